r"""Rearrange documents so that a model learns to fill in a missing middle.

A text of n units (words with the white space before them) is cut after two drawn numbers of
units. One regular expression per row, ``(unit{a}+)(unit{b-a}+)(.*)``, captures all three parts in
one match. Its counted groups are possessive: Java matches those in a loop, while others recurse
and overflow the stack on long texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwise.llm.common import text_or_empty

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
UNIT = r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++"
PLAIN, PSM, SPM = "plain", "psm", "spm"
# The order of prefix (1), middle (2) and suffix (3) in each form.
_ORDERS = {PSM: f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2", SPM: f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2"}


def draws(key: str | Column, seed: int) -> list[Column]:
    """Four unsigned 32-bit numbers that depend on the seed and the key alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, rate: int = 50, spm_rate: int = 80, seed: int = 42) -> DataFrame:
    """Every row of ``docs`` as (doc_id, text, n, form, output).

    ``rate`` percent of the documents are rearranged, ``spm_rate`` percent of these with the suffix
    first. Empty texts and texts that contain a marker stay plain; a null text is empty. Repeated
    rows get the same form, and rows without an id draw alike.
    """
    first, second, chosen, order = (F.col(f"draw{i}") for i in range(4))
    marked = F.lit(False)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked |= F.contains("text", F.lit(marker))
    counted = docs.select(
        "doc_id",
        text_or_empty().alias("text"),
        *[draw.alias(f"draw{i}") for i, draw in enumerate(draws("doc_id", seed))],
    ).withColumn("n", F.regexp_count("text", F.lit(UNIT)).cast("long"))
    a, b = (pick(first % (F.col("n") + 1), second % (F.col("n") + 1)) for pick in (F.least, F.greatest))
    form = (
        F.when((F.col("text") == "") | marked | (chosen % 100 >= rate), PLAIN)
        .when(order % 100 < spm_rate, SPM)
        .otherwise(PSM)
    )
    unit = f"((?:{UNIT}){{"
    pattern = F.concat(F.lit(r"(?s)\A" + unit), a, F.lit("}+)" + unit), b - a, F.lit("}+)(.*)"))
    replaced = F.regexp_replace("text", pattern, F.when(F.col("form") == SPM, _ORDERS[SPM]).otherwise(_ORDERS[PSM]))
    return counted.withColumn("form", form).select(
        "doc_id", "text", "n", "form", F.when(F.col("form") == PLAIN, F.col("text")).otherwise(replaced).alias("output")
    )


def parts(output: str | Column, form: str | Column) -> dict[str, Column]:
    """The prefix, middle and suffix of an output; null for a plain one."""
    cut = F.when(F.col(form) != PLAIN, F.split(output, "<[PSM]>"))
    spm = F.col(form) == SPM
    return {
        "prefix": F.when(spm, cut[2]).otherwise(cut[1]),
        "middle": cut[3],
        "suffix": F.when(spm, cut[1]).otherwise(cut[2]),
    }


def restored(output: str, form: str) -> Column:
    """The document's own text, rebuilt from the output and its form."""
    found = parts(output, form)
    return F.coalesce(F.concat(found["prefix"], found["middle"], found["suffix"]), output)
