"""Find and redact personal data: strict patterns, and boosted trees for looser candidates.

E-mail addresses, IP addresses, card numbers and phone numbers in their strict forms are always
found. Two broad patterns also propose anything that looks like a long number or an address.
Gradient-boosted trees score these by format and context, and those above a calibrated threshold
are added. The trees learn from the corpus itself: positive examples are its strict matches,
rewritten in looser forms, and negative ones are candidates known to be something else, such as
digits inside a hexadecimal key. Other candidates are what the trees are to judge, so they are no
examples. Everything runs as DataFrame expressions; the trees are one as well.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwise.llm.common import stored, text_or_empty

KINDS = ("email", "ip", "card", "phone")
# At the start of a run of its first characters, or right after the match before.
_NAME = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++"
PATTERNS = {
    "email": _NAME + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LOOSE_PATTERNS = {
    "number": r"(?<![0-9])\(?[0-9](?:[ ().-]{0,2}[0-9]){6,}+",
    "address": _NAME + r"(?:@| ?[(\[]at[)\]] ?)[A-Za-z0-9-]++(?:(?:\.| ?[(\[]dot[)\]] ?)[A-Za-z0-9-]++)*+",
}
CONTEXT = 12
# The trees learn from about this many examples of each sort.
MOST_EXAMPLES = 4000
TREES, DEPTH = 10, 3
LEAST_PRECISION = 0.95
_DOTTED_HOST = r"(?:@|[(\[]at[)\]] ?)[A-Za-z0-9-]+(?:\.| ?[(\[]dot[)\]])"
_DATE = r"^(?:(?:19|20)[0-9]{2}([.-])[01][0-9]\1[0-3][0-9]|[0-3]?[0-9]([.-])[01]?[0-9]\2(?:19|20)[0-9]{2})(?![0-9])"
# Numbers known to be no personal data: year ranges, version numbers, coordinates, grouped thousands.
_YEARS = r"^(?:19|20)[0-9]{2}[ -]{1,3}(?:19|20)[0-9]{2}(?![0-9])"
_VERSION = r"^(?=.{7,15}$)[0-9]+(?:\.[0-9]+){3}$"
_COORDINATE = r"(?:[1-9]?[0-9]|1[0-7][0-9])\.[0-9]{4,}"
_THOUSANDS = r"^[1-9][0-9]?([ .])[0-9]{3}(?:\1[0-9]{3})+$"
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"


class Detector(NamedTuple):
    """Trees and the least score of an added span; without trees nothing is added."""

    trees: GBTClassificationModel | None
    threshold: float


def _count(text: Column, characters: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{characters}]", ""))


def _passes_luhn(digits: Column) -> Column:
    """Whether up to 20 digits have a valid Luhn check digit."""
    padded = F.lpad(digits, 20, "0")
    doubled = F.translate(padded, "0123456789", "0246813579")
    total = sum((F.ascii(F.substring(doubled if i % 2 else padded, i, 1)) - 48 for i in range(1, 21)), F.lit(0))
    return total % 10 == 0


def _is_strict(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(digits).between(13, 19) & _passes_luhn(digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _strict_test(kind: str) -> Callable[[Column], Column]:
    return lambda s: _is_strict(kind, s["value"])


def _located(df: DataFrame, name: str, pattern: str, possible: Column) -> DataFrame:
    """Add array column ``name``: start, end, value and nearby text of a pattern's matches in ``text``.

    The text between the matches gives their positions, in code points, and their context.
    """
    values, gaps = F.col(f"{name}_values"), F.col(f"{name}_gaps")
    found = df.withColumn(
        f"{name}_values",
        F.when(possible, F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).otherwise(F.array().cast("array<string>")),
    ).withColumn(f"{name}_gaps", F.when(F.size(values) > 0, F.split("text", pattern, -1)))
    zipped = F.transform(
        values, lambda v, i: F.struct(v.alias("v"), F.element_at(gaps, i + 1).alias("a"), F.element_at(gaps, i + 2).alias("b"))
    )

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["a"])
        end = start + F.length(x["v"])
        match = F.struct(
            start.alias("start"), end.alias("end"), x["v"].alias("value"),
            F.right(x["a"], F.lit(CONTEXT)).alias("before"), F.left(x["b"], F.lit(CONTEXT)).alias("after"),
        )
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(match)).alias("found"))

    kind = "array<struct<start: int, end: int, value: string, before: string, after: string>>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("found"))
    spans = F.when(F.size(values) > 0, F.aggregate(zipped, start, add, lambda s: s["found"])).otherwise(F.array().cast(kind))
    return found.withColumn(name, spans).drop(f"{name}_values", f"{name}_gaps")


def _candidates(df: DataFrame) -> DataFrame:
    """Add the strict spans of each kind and the loose ones to rows with a ``text``."""
    has_digit, has_at = F.col("text").rlike("[0-9]"), F.col("text").contains("@")
    for kind in KINDS:
        df = _located(df, kind, PATTERNS[kind], has_at if kind == "email" else has_digit)
        df = df.withColumn(kind, F.filter(kind, _strict_test(kind)))
    df = _located(df, "number", LOOSE_PATTERNS["number"], has_digit)
    df = _located(df, "address", LOOSE_PATTERNS["address"], has_at | F.col("text").rlike(r"[(\[]at[)\]]"))
    return df.withColumn("strict", F.concat(*KINDS)).withColumn("loose", F.concat("number", "address"))


def _features(s: Column) -> dict[str, Column]:
    """Numbers about a candidate's format and context, without what `_is_other` goes by in the context."""
    value, near = s["value"], F.concat(s["before"], s["after"])
    return {
        "length": F.length(value).cast("double"),
        "digits": _count(value, "0-9").cast("double"),
        "letters": _count(value, "A-Za-z").cast("double"),
        "dots": _count(value, ".").cast("double"),
        "spaces": _count(value, " ").cast("double"),
        "dashes": _count(value, "-").cast("double"),
        "brackets": _count(value, "()").cast("double"),
        "has_host": value.rlike(_DOTTED_HOST).cast("double"),
        "capitals_near": _count(near, "A-Z").cast("double"),
    }


def _overlaps_strict(s: Column) -> Column:
    return F.exists("strict", lambda t: (t["start"] < s["end"]) & (s["start"] < t["end"]))


def _is_other(s: Column) -> Column:
    """Whether a candidate that overlaps no strict match is known to be no personal data.

    That is a number inside a hexadecimal key, a date or range of years, a decimal fraction, a pair of
    coordinates, grouped thousands, a version number (an IP address would be strict), an ISBN, a run of
    more digits than a phone number has (a valid card number would be strict), or a name at something
    without a dot.
    """
    value = s["value"]
    isbn = s["before"].rlike("(?i)isbn") | (value.rlike("^97[89]") & (_count(value, "0-9") == 13))
    around = F.concat(F.regexp_extract(s["before"], "[0-9A-Za-z_]*$", 0), F.regexp_extract(s["after"], "^[0-9A-Za-z_]*", 0))
    number = (
        around.rlike("^[0-9A-Fa-f]*[A-Fa-f][0-9A-Fa-f]*$") | value.rlike(_DATE) | value.rlike(r"^(?:[0-9]\.[0-9]+|[0-9]{16,})$")
        | value.rlike(_YEARS) | value.rlike(_VERSION) | value.rlike(_THOUSANDS) | isbn
        | value.rlike(rf"^{_COORDINATE}(?: -?{_COORDINATE})?$")
    )
    return F.when(value.rlike("[A-Za-z]"), ~value.rlike(_DOTTED_HOST)).otherwise(number)


def _is_credible(s: Column) -> Column:
    """Whether a candidate can be what it would be added as.

    More digits than a national phone number has are a valid card number, two of them side by side,
    or an international call that begins with 00.
    """
    digits = F.regexp_replace(s["value"], "[^0-9]", "")
    n = F.length(digits)
    half = (n / 2).cast("int")
    valid = lambda part: F.length(part).between(13, 19) & _passes_luhn(part)
    two_cards = (n % 2 == 0) & valid(F.left(digits, half)) & valid(F.right(digits, half))
    return s["value"].rlike("[A-Za-z]") | (n < 13) | valid(digits) | two_cards | ((n <= 15) & digits.startswith("00"))


def _loosely_written(kind: str, value: Column) -> list[Column]:
    """A strict e-mail address, phone number or card number in forms that only the loose patterns find."""
    if kind == "email":
        name, host = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
        return [
            F.concat(name, F.lit(at), F.replace(host, F.lit("."), F.lit(dot)))
            for at, dot in ((" (at) ", " (dot) "), ("(at)", "(dot)"), ("[at]", "[dot]"), (" (at) ", "."), ("@", " (dot) "))
        ]
    if kind == "phone":
        # Without the plus sign, and without the country code where it stands apart.
        national = F.regexp_replace(value, r"^\+(?:[0-9]{1,3}(?:[ .-]+|(?=\()))?", "")
        plain = F.regexp_replace(national, "[()]", " ")
        return [F.substring(value, 2, 1000), national] + [F.regexp_replace(F.trim(plain), "[ .-]+", sep) for sep in (" ", "-", ".")]
    digits = F.regexp_replace(value, "[^0-9]", "")
    groups = [F.regexp_replace(digits, "([0-9]{4})(?=[0-9])", f"$1{sep}") for sep in (".", "  ")]
    return [*groups, F.concat(value, F.lit(" "), value)]


def _example(sort: str, label: float, weight: float, s: Column) -> Column:
    fields = {"sort": F.lit(sort), "label": F.lit(label), "weight": F.lit(weight), "s": s}
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _rewritten(kind: str, s: Column) -> Column:
    """Positive examples from a strict match; they share a weight of 1."""
    forms = _loosely_written(kind, s["value"])
    return F.array(*(_example(kind, 1.0, 1 / len(forms), s.withField("value", form)) for form in forms))


def _examples(docs: DataFrame) -> DataFrame:
    """The examples in all documents: held_out, sort, label, weight and the features.

    A quarter of the texts is held out. Equal examples are one row with the sum of their weights.
    """
    positive = [F.flatten(F.transform(kind, partial(_rewritten, kind))) for kind in ("email", "card", "phone")]
    negative = [
        F.transform(F.filter(name, lambda s: ~_overlaps_strict(s) & _is_other(s)), partial(_example, name, 0.0, 1.0))
        for name in LOOSE_PATTERNS
    ]
    held_out = F.pmod(F.xxhash64("text"), F.lit(4)) == 0
    features = [value.alias(name) for name, value in _features(F.col("x.s")).items()]
    return (
        _candidates(docs.select(text_or_empty().alias("text")))
        .select(held_out.alias("held_out"), F.explode(F.concat(*positive, *negative)).alias("x"))
        .select("held_out", "x.sort", "x.label", "x.weight", *features)
        .groupBy("held_out", "sort", "label", *_feature_names())
        .agg(F.round(F.sum("weight"), 6).alias("weight"))
    )


def learn_detector(docs: DataFrame, most: int = MOST_EXAMPLES) -> Detector:
    """Fit the trees on about ``most`` examples of each sort, the same on every run.

    The examples come from all documents, however few have any. The held-out ones set the
    threshold: the lowest score above which at least LEAST_PRECISION of them are positive. If there
    are too few to hold any out, all serve for both. Without examples of both labels there is
    nothing to learn, and the detector adds no spans.
    """
    names = _feature_names()
    rows = stored(_examples(docs))
    sorts = rows.groupBy("held_out", "sort", "label").count().collect()
    if len({r["label"] for r in sorts}) < 2:
        return Detector(None, 1.0)
    apart = len({(r["held_out"], r["label"]) for r in sorts}) == 4
    fitting, judging = (rows.where("NOT held_out"), rows.where("held_out")) if apart else (rows, rows)
    sizes = {}
    for r in sorts:
        if not (apart and r["held_out"]):
            sizes[r["sort"]] = sizes.get(r["sort"], 0) + r["count"]
    share = F.coalesce(*(F.when(F.col("sort") == sort, F.lit(min(1.0, most / n))) for sort, n in sizes.items()))
    place = F.pmod(F.xxhash64(*names), F.lit(1 << 30)) / (1 << 30)
    sample = stored(fitting.where(place < share).repartition(1).sortWithinPartitions("sort", "held_out", *names))
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(sample)
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=3, labelCol="label", weightCol="weight").fit(vectors)
    # Scores are rounded down, which bounds how many reach the driver.
    score = F.floor(tree_score(trees, {name: F.col(name) for name in names}) * 1000) / 1000
    by_score = judging.groupBy(score.alias("score")).agg(F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("n"))
    threshold, right, n = 1.0, 0.0, 0.0
    for value, right_here, n_here in sorted(by_score.collect(), reverse=True):
        right, n = right + right_here, n + n_here
        if right >= LEAST_PRECISION * n:
            threshold = value
    return Detector(trees, max(0.5, threshold))


def tree_score(model: GBTClassificationModel, features: dict[str, Column]) -> Column:
    """The model's probability of class 1 as an expression over its features, in their order."""
    inputs = list(features.values())

    def value(node) -> Column:
        if node.subtreeDepth() == 0:
            return F.lit(node.prediction())
        split = node.split()
        low = inputs[split.featureIndex()] <= F.lit(split.threshold())
        return F.when(low, value(node.leftChild())).otherwise(value(node.rightChild()))

    margin = sum((w * value(tree._call_java("rootNode")) for w, tree in zip(model.treeWeights, model.trees)), F.lit(0.0))
    return 1 / (1 + F.exp(-2 * margin))


def _added(detector: Detector) -> Column:
    """Loose spans that the trees select, as (kind, start, end).

    Those that overlap a strict one, are known to be something else or are no possible card are left out.
    """
    if detector.trees is None:
        return F.array().cast("array<struct<kind: int, start: int, end: int>>")
    described = F.transform(
        F.filter("loose", lambda s: ~_overlaps_strict(s) & ~_is_other(s) & _is_credible(s)),
        lambda s: F.struct(s.alias("s"), F.struct(*(v.alias(k) for k, v in _features(s).items())).alias("f")),
    )
    names = _feature_names()
    selected = F.filter(
        described, lambda x: tree_score(detector.trees, {n: x["f"][n] for n in names}) >= F.lit(detector.threshold)
    )
    return F.transform(selected, lambda x: _numbered(_likely_kind(x), x["s"]))


def _feature_names() -> list[str]:
    return list(_features(F.struct(*(F.lit("").alias(c) for c in ("value", "before", "after")))))


def _likely_kind(x: Column) -> Column:
    order = {kind: F.lit(i) for i, kind in enumerate(KINDS)}
    call = x["s"]["value"].rlike(r"^\(?00") & (x["f"]["digits"] <= 15)
    return (
        F.when(x["f"]["letters"] > 0, order["email"])
        .when((x["f"]["digits"] >= 13) & ~call, order["card"])
        .otherwise(order["phone"])
    )


def _numbered(kind: Column, s: Column) -> Column:
    return F.struct(kind.alias("kind"), s["start"].alias("start"), s["end"].alias("end"))


def find_private_data(docs: DataFrame, detector: Detector) -> DataFrame:
    """Each document with its spans: (row, text, strict, spans).

    ``row`` holds the columns of ``docs``. ``strict`` and ``spans`` are arrays of (kind, start, end),
    sorted, with code point positions and the kind's place in KINDS; ``spans`` has the strict ones
    and the added ones. Spans of different kinds may overlap. Null texts are empty.
    """
    rows = docs.select(F.struct("*").alias("row"), text_or_empty().alias("text"))
    by_kind = [F.transform(k, partial(_numbered, F.lit(i))) for i, k in enumerate(KINDS)]
    return (
        _candidates(rows)
        .select("row", "text", F.concat(*by_kind).alias("found"), _added(detector).alias("added"))
        .select(
            "row", "text", F.array_sort("found").alias("strict"), F.array_sort(F.concat("found", "added")).alias("spans")
        )
    )


def span_text(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["kind"] + 1), s["start"], s["end"])), ","
    )


def redact(docs: DataFrame, detector: Detector) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind, such as [email].

    Overlapping spans are replaced together, by the kind of the first. Null texts stay null.
    """
    kinds = F.array(*map(F.lit, KINDS))
    by_start = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["kind"])))

    def replace(state: Column, s: Column) -> Column:
        start, end, kind = s["start"], s["end"], s["kind"]
        fresh = start >= state["at"]
        between = F.substring(F.col("text"), state["at"] + 1, start - state["at"])
        added = F.concat(state["out"], between, F.lit("["), F.element_at(kinds, kind + 1), F.lit("]"))
        return F.struct(F.greatest(state["at"], end).alias("at"), F.when(fresh, added).otherwise(state["out"]).alias("out"))

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest: Callable[[Column], Column] = lambda s: F.concat(
        s["out"], F.substring(F.col("text"), s["at"] + 1, F.length("text"))
    )
    redacted = F.when(F.size("spans") > 0, F.aggregate(by_start, begin, replace, rest)).otherwise(F.col("row.text"))
    return find_private_data(docs, detector).select(F.col("row").withField("text", redacted).alias("row")).select("row.*")
