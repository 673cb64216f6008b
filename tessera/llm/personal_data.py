"""Personal data in texts: checked formats, and candidates a boosted model accepts.

Generators with high recall propose spans that may overlap: addresses written
in words, and groups of digits of any layout.  Gradient-boosted trees judge a
candidate by its format and the words before it.  Positive examples are the
candidates that touch a span with a checked format (see ``find_checked``) and
labelled texts in free formats; negative ones are labelled texts and candidates
in formats known to be harmless.  Other candidates may be either, and nothing is
learned from them.  The score from which a candidate is reported is calibrated on
examples held back from training.

The fitted trees are applied as column expressions, within the row of the text.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.labelled_spans import HARMLESS, PERSONAL
from tessera.llm.spans import SPANS, in_order, let, matches
from tessera.workspace import save_table

KINDS = ["email", "ip", "card", "phone", "likely"]
# A match starts where the last one ended or a run begins, so long runs are read once.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"(?:\G|(?<![0-9]))[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_WRITTEN_ADDRESS = (
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?(?:@|[\[(]at[\])]) ?[A-Za-z0-9-]++(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]++)++"
)
# A comma or full stop before a space ends a group of digits, so that the next number stays apart.
_DIGIT_GROUPS = r"(?<![0-9A-Za-z.+(-])[+(]{0,2}[0-9](?:(?![.,]\x20)[\x20().,/-]{0,2}[0-9]){6,}+"
_CONTEXT = 24
_CONTEXT_WORDS = [
    r"(?i)\b(phone|t[ée]l([ée](f|ph)\p{L}*)?|mobile|cell|call|fax)\b",
    r"(?i)\b(card|visa|credit|account|iban)\b",
    r"(?i)\b(mail|contact|write|reach)\b",
    r"(?i)\b(order|invoice|item|isbn|issn|version|release|ticket|token|page|ref)\b",
]
# Formats that are no personal data: dates, versions, and numbers named as those of a thing.
_DATE = r"^(?:(?:19|20)[0-9]{2}([-/.])[0-9]{2}\1[0-9]{2}|[0-9]{2}([-/.])[0-9]{2}\2(?:19|20)[0-9]{2})$"
_VERSION = r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4,}$"
_NUMBERED = r"(?i)\b(order|invoice|item|isbn|issn|version|release|ticket|page|ref)\b[^\p{L}]*$"
_FILLS = 60


def passes_luhn(value: Column) -> Column:
    """Whether the digits of ``value`` have a valid Luhn check digit."""
    digits = F.split(F.reverse(F.regexp_replace(value, "[^0-9]", "")), "(?<=.)(?=.)").cast("array<int>")
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + d) % 10 == 0


def _digits(value: Column) -> Column:
    return F.length(F.regexp_replace(value, "[^0-9]", ""))


def find_checked(text: Column) -> Column:
    """Spans of e-mail and IP addresses, card and phone numbers that pass their checks.

    IP parts are at most 255, cards have 13 to 19 digits and a Luhn check digit,
    phone numbers start with + and have 9 to 15 digits.
    """
    parts = lambda v: F.forall(F.split(v, r"\."), lambda p: (F.length(F.ltrim(p, F.lit("0"))) <= 3) & (F.right(p, F.lit(3)).cast("int") <= 255))
    return F.concat(
        matches(text, _EMAIL, "email"),
        matches(text, _IP, "ip", parts),
        matches(text, _CARD, "card", lambda v: F.when(_digits(v).between(13, 19), passes_luhn(v)).otherwise(F.lit(False))),
        matches(text, _PHONE, "phone", lambda v: _digits(v).between(9, 15)),
    )


def candidates(text: Column) -> Column:
    """Spans that may be personal data, of any layout; they may overlap."""
    return F.concat(matches(text, _WRITTEN_ADDRESS, "likely"), matches(text, _DIGIT_GROUPS, "likely"))


def _before(text: Column, span: Column) -> Column:
    """The words just before a candidate, back to the number before it at most."""
    begin = F.greatest(span["start"] - _CONTEXT, F.lit(0))
    return F.regexp_extract(F.substring(text, begin + 1, span["start"] - begin), "[^0-9]*$", 0)


def _fails_as_card(value: Column) -> Column:
    """Whether ``value`` is as long as a card number but has no valid check digit."""
    return F.when(_digits(value).between(13, 19), ~passes_luhn(value)).otherwise(F.lit(False))


def _harmless(text: Column, span: Column) -> Column:
    """Whether a candidate that no checked span touches has a format known to be harmless."""
    value = span["value"]
    known = F.regexp_like(value, F.lit(_DATE)) | F.regexp_like(value, F.lit(_VERSION)) | _fails_as_card(value)
    return known | F.regexp_like(_before(text, span), F.lit(_NUMBERED))


def features(text: Column, span: Column) -> Column:
    """Format of a candidate and the words just before it, as array<double>."""
    value, before = span["value"], _before(text, span)
    numbers = [
        F.length(value),
        _digits(value),
        F.regexp_count(value, F.lit("[0-9]+")),
        F.length(F.regexp_replace(value, r"[^\x20]", "")),
        F.length(F.regexp_replace(value, "[^-]", "")),
        F.length(F.regexp_replace(value, "[^.]", "")),
        F.length(F.regexp_extract(value, "^[^0-9]*([0-9]+)", 1)),
        F.length(F.regexp_extract(value, "([0-9]*)[^0-9]*$", 1)),
        F.regexp_like(value, F.lit("@|at[\\])]")),
        F.regexp_like(value, F.lit("[()]")),
        F.length(F.regexp_replace(value, "[^,]", "")),
        F.length(F.regexp_replace(value, "[^/]", "")),
        F.regexp_like(value, F.lit("^[+(]*0")),
        F.regexp_like(value, F.lit("^(19|20)[0-9]{2}(?![0-9])|(?<![0-9])(19|20)[0-9]{2}$|^20[0-9]{6}$")),
        F.regexp_like(value, F.lit("[0-9]$")),
        F.regexp_like(value, F.lit(r"[^\x20][.]\x20")),
        F.regexp_like(F.substring(text, span["end"] + 1, F.lit(1)), F.lit("[A-Za-z]")),
        _fails_as_card(value),
        *(F.regexp_like(before, F.lit(w)) for w in _CONTEXT_WORDS),
    ]
    return F.array(*[n.cast("double") for n in numbers])


def _touches(spans: Column, s: Column) -> Column:
    return F.exists(spans, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))


class CandidateModel:
    """Boosted trees as a column expression, and the calibrated limit of their margin."""

    def __init__(self, model: GBTClassificationModel, limit: float) -> None:
        self.trees = [(w, _read(t._java_obj.rootNode())) for w, t in zip(model.treeWeights, model.trees, strict=True)]
        self.limit = limit

    def margin(self, values: Column) -> Column:
        return sum((_score(tree, values) * weight for weight, tree in self.trees), F.lit(0.0))


def _read(node) -> tuple | float:
    """A tree node as (feature, threshold, left, right), or a leaf's prediction."""
    if node.subtreeDepth() == 0:
        return node.prediction()
    return node.split().featureIndex(), node.split().threshold(), _read(node.leftChild()), _read(node.rightChild())


def _score(tree: tuple | float, values: Column) -> Column:
    if isinstance(tree, float):
        return F.lit(tree)
    feature, threshold, left, right = tree
    return F.when(F.get(values, feature) <= threshold, _score(left, values)).otherwise(_score(right, values))


def _labelled(spark: SparkSession) -> DataFrame:
    """The labelled texts, each filled in ``_FILLS`` ways (columns t and label)."""
    texts = F.array(*[F.struct(F.lit(t).alias("t"), F.lit(label).alias("label")) for label, of in ((1.0, PERSONAL), (0.0, HARMLESS)) for t in of])

    def fill(c: Column, i: Column) -> Column:
        drawn = lambda n: F.pmod(F.xxhash64("id", "t", i), F.lit(n)).cast("int")
        word = F.substring(F.lit("marisolandrewinter"), drawn(11) + 1, drawn(7) + 2)
        return F.when(c == "#", drawn(10).cast("string")).when(c == "*", word).otherwise(c)

    filled = F.array_join(F.transform(F.split("t", "(?<=.)(?=.)"), fill), "")
    return spark.range(0, _FILLS, 1, 1).select("id", F.inline(texts)).select(filled.alias("t"), "label")


def train(docs: DataFrame, text: str = "text", precision: float = 0.98, seed: int = 11) -> CandidateModel:
    """Fit the candidate model on the labelled texts and all documents of ``docs``.

    Personal and harmless examples weigh the same, and within each the labelled
    texts as much as the documents.  A quarter of the examples calibrates the
    limit: the lowest margin from which a share ``precision`` of the accepted
    weight is personal data.
    """
    texts = docs.where(F.col(text).isNotNull()).select(F.col(text).alias("t"), F.lit(None).cast("double").alias("label"))
    found = texts.unionByName(_labelled(docs.sparkSession)).withColumn("checked", find_checked(F.col("t")))
    spans = found.select("t", "label", "checked", F.explode(candidates(F.col("t"))).alias("s"))
    touched = _touches(F.col("checked"), F.col("s"))
    learned = F.when(touched, F.lit(1.0)).when(_harmless(F.col("t"), F.col("s")), F.lit(0.0))
    examples = spans.where(F.col("label").isNull() | ~touched).select(
        F.array_compact(features(F.col("t"), F.col("s"))).alias("x"),
        F.coalesce("label", learned).alias("label"),
        F.col("label").isNotNull().alias("made"),
        (F.pmod(F.xxhash64("t", "s.start"), F.lit(4)) == 0).alias("held"),
    )
    # Examples with equal features are one row that weighs as much as all of them.
    examples = examples.where("label is not null").groupBy("x", "label", "made", "held").agg(F.count("*").alias("n"))
    examples = save_table(examples, docs.sparkSession, "candidate-examples")
    sizes = {(r[0], r[1]): r[2] for r in examples.groupBy("label", "made").agg(F.sum("n")).collect()}
    weight = F.lit(0.0)
    for (label, made), n in sizes.items():
        share = 1000.0 / n / sum((label, m) in sizes for m in (True, False))
        weight = F.when((F.col("label") == label) & (F.col("made") == made), F.lit(share)).otherwise(weight)
    examples = examples.withColumn("weight", weight * F.col("n"))
    vectors = examples.where("not held").select(array_to_vector("x").alias("features"), "label", "weight")
    trees = GBTClassifier(maxIter=10, maxDepth=4, stepSize=0.3, seed=seed, weightCol="weight", cacheNodeIds=False).fit(vectors)
    model = CandidateModel(trees, 0.0)
    margin = F.round(model.margin(F.col("x")), 2)
    weighed = examples.where("held").groupBy(margin.alias("margin"))
    counted = sorted(weighed.agg(F.sum(F.col("label") * F.col("weight")), F.sum("weight")).collect(), reverse=True)
    model.limit, right, total = counted[0][0], 0.0, 0.0
    for r in counted:
        right, total = right + r[1], total + r[2]
        if right >= precision * total:
            model.limit = r[0]
    return model


def find_personal_data(text: Column, model: CandidateModel | None) -> Column:
    """Spans of personal data in ``text``, by kind as in ``KINDS`` and then start.

    Kind likely marks candidates that the model accepts and that no checked span
    touches.  A null or empty text has no spans.
    """

    def with_likely(checked: Column) -> Column:
        def accepted(s: Column) -> Column:
            score = let(features(text, s), model.margin)
            return F.when(_touches(checked, s), F.lit(False)).otherwise(score >= model.limit)

        return F.concat(checked, F.filter(candidates(text), accepted).cast(SPANS))

    checked = find_checked(text)
    return in_order(checked if model is None else let(checked, with_likely), KINDS, by_start=False)
