"""Toxicity scores from a classifier chain.

The categories are predicted one after the other: each linear model sees which shares of a text's words are
abusive and the probabilities of all earlier categories. While training, those earlier probabilities come
from models that have not seen the row (out-of-fold), so later models learn how far they can be trusted.

Besides the terms given for each category, abusive words and word beginnings of any language are learned from
the labels. Training uses a sample of labelled texts of at most ``sample_rows`` rows. Scoring reads every text
whole.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbeam.llm.corpus import read_documents, words

#: Kinds of abuse and words that mark them. A labelled toxic text counts for each kind it has a word of.
CATEGORY_TERMS = {
    "insulted_mind": ["idiot", "moron", "stupid", "dumb", "fool", "imbecile"],
    "insulted_worth": ["worthless", "loser", "pathetic", "clown", "useless"],
    "contempt": ["scum", "trash", "disgusting", "filth", "vermin"],
}
#: The last category of the chain: the label itself.
OVERALL = "toxic"
#: Letters of the word beginnings that are learned, besides whole words (0): inflected languages vary the rest.
BEGINNINGS = (0, 4, 5, 7)
SAMPLE_ROWS = 20_000
FOLDS = 2


@dataclass
class ToxicityChain:
    """A fitted chain: given and learned abusive words, and one (category, model or constant) per link."""

    terms: dict[str, list[str]]
    learned: dict[int, list[str]]
    links: list[tuple[str, LogisticRegressionModel | float]] = field(default_factory=list)


def _beginning(word: Column, letters: int) -> Column:
    return F.substring(word, 1, letters) if letters else word


def _learn_terms(sample: DataFrame) -> dict[int, list[str]]:
    """Words and beginnings that toxic texts hold far more often than others, by number of letters.

    They occur in at least 1% of the toxic texts, at five times the rate of the others, and the difference is
    at least five standard errors. The first two rules bound their number.
    """
    totals = sample.agg(F.sum("_toxic").alias("t"), F.count(F.lit(1)).alias("n")).first()
    toxic, clean = float(totals["t"] or 0), float((totals["n"] or 0) - (totals["t"] or 0))
    if not toxic or not clean:
        return {}

    def terms(letters: int) -> Column:
        return F.transform(F.filter("_words", lambda w: F.length(w) >= letters),
                           lambda w: F.concat(F.lit(f"{letters}:"), _beginning(w, letters)))  # distinct strings are fast

    seen = F.explode(F.array_distinct(F.flatten(F.array(*map(terms, BEGINNINGS)))))
    counts = sample.select("_toxic", seen.alias("s")).groupBy("s").agg(
        F.sum("_toxic").alias("a"), F.count(F.lit(1)).alias("n"))
    here, elsewhere, share = F.col("a") / toxic, (F.col("n") - F.col("a")) / clean, F.col("n") / (toxic + clean)
    error = F.sqrt(share * (1 - share) * (1 / toxic + 1 / clean))
    found = counts.where((here >= 0.01) & (here >= 5 * elsewhere) & (here - elsewhere >= 5 * error)).select("s")
    learned: dict[int, list[str]] = {}
    for row in found.orderBy("s").collect():
        letters, term = row["s"].split(":", 1)
        learned.setdefault(int(letters), []).append(term)
    return learned


def _abusive_shares(terms: dict[str, list[str]], learned: dict[int, list[str]]) -> Column:
    """Per cent of a text's words that are terms of each category, and that are learned terms."""
    def percent(is_abusive) -> Column:
        return 100 * F.size(F.filter("_words", is_abusive)) / F.greatest(F.size("_words"), F.lit(1))

    def is_learned(w: Column) -> Column:
        hit = F.lit(False)
        for letters, known in learned.items():
            hit = hit | _beginning(w, letters).isin(known)
        return hit

    def is_one_of(known: list[str]):
        return lambda w: w.isin(known)

    return F.array(*[percent(is_one_of(known)) for known in terms.values()], percent(is_learned))


def _with_features(rows: DataFrame, earlier: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=["_shares", *earlier], outputCol="_x").transform(rows)


def _fit(rows: DataFrame, category: str, earlier: list[str]) -> LogisticRegressionModel | float:
    """A linear model, or the smoothed share of the category when the rows hold only one class."""
    got = rows.agg(F.sum(category).alias("a"), F.count(F.lit(1)).alias("n")).first()
    ones, n = float(got["a"] or 0), float(got["n"] or 0)
    if not ones or ones == n:
        return (ones + 0.5) / (n + 1.0)
    learner = LogisticRegression(featuresCol="_x", labelCol=category, maxIter=30, regParam=1e-4)
    return learner.fit(_with_features(rows, earlier))


def _predict(rows: DataFrame, earlier: list[str], model: LogisticRegressionModel | float, out: str) -> DataFrame:
    if isinstance(model, float):
        return rows.withColumn(out, F.lit(model))
    model = model.copy().setProbabilityCol("_p").setRawPredictionCol("").setPredictionCol("")
    return model.transform(_with_features(rows, earlier)).withColumn(out, vector_to_array("_p")[1]).drop("_x", "_p")


def _shares_vector(terms: dict[str, list[str]], learned: dict[int, list[str]]) -> Column:
    return array_to_vector(_abusive_shares(terms, learned))


def fit_toxicity_chain(docs: DataFrame, labels: DataFrame, category_terms: dict[str, list[str]] | None = None,
                       sample_rows: int = SAMPLE_ROWS, folds: int = FOLDS) -> ToxicityChain:
    """Fits the chain on ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic 0/1).

    Rows without id, text or label don't train. Without a toxic or without a clean row the chain gives every
    text the same probability.
    """
    terms = CATEGORY_TERMS if category_terms is None else category_terms
    chosen = labels.where("doc_id is not null and toxic is not null").select(
        F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("_toxic")).orderBy(
        F.xxhash64("_id"), "_id", "_toxic").limit(sample_rows)
    sample = docs.where("text is not null").select(F.col("doc_id").alias("_id"), "text").join(
        F.broadcast(chosen), "_id")  # at most sample_rows rows of two numbers
    sample = sample.select("_id", "_toxic", words(F.col("text")).alias("_words")).persist()
    chain = ToxicityChain(terms, _learn_terms(sample))
    kinds = [F.col("_toxic") * F.arrays_overlap("_words", F.array(*map(F.lit, v))).cast("int") for v in terms.values()]
    # A bounded sample of a few numbers a row: one partition spares each solver step a round of small tasks.
    rows = sample.select(
        _shares_vector(terms, chain.learned).alias("_shares"), F.pmod(F.xxhash64("_id", F.lit(7)), F.lit(folds)).alias(
            "_fold"), *[k.alias(f"_is_{name}") for name, k in zip(terms, kinds)],
        F.col("_toxic").alias(f"_is_{OVERALL}")).coalesce(1).persist()
    earlier: list[str] = []
    for category in [*terms, OVERALL]:
        label, out = f"_is_{category}", f"_p_{category}"
        chain.links.append((category, _fit(rows, label, earlier)))
        if category == OVERALL:
            break
        scored, unseen = rows, F.lit(None).cast("double")
        for k in range(folds):
            model = _fit(rows.where(F.col("_fold") != k), label, earlier)
            scored = _predict(scored, earlier, model, f"_fold_{k}")
            unseen = F.when(F.col("_fold") == k, F.col(f"_fold_{k}")).otherwise(unseen)
        following = scored.withColumn(out, unseen).drop(*[f"_fold_{k}" for k in range(folds)]).persist()
        following.count()
        rows.unpersist()
        rows = following
        earlier.append(out)
    rows.unpersist()
    sample.unpersist()
    return chain


def score_toxicity(docs: DataFrame, chain: ToxicityChain) -> DataFrame:
    """(document, toxicity): each whole row of ``docs``, which needs a ``text``, and a probability per category.

    Null and empty texts hold no words and get the probabilities of a text without abusive ones.
    """
    scored = docs.select(F.struct("*").alias("document"), words(F.col("text")).alias("_words")).select(
        "document", _shares_vector(chain.terms, chain.learned).alias("_shares"))
    earlier: list[str] = []
    for category, model in chain.links:
        scored = _predict(scored, earlier, model, f"_p_{category}")
        earlier.append(f"_p_{category}")
    return scored.select("document", F.struct(*[F.col(f"_p_{c}").alias(c) for c, _ in chain.links]).alias("toxicity"))


def drop_toxic(docs: DataFrame, chain: ToxicityChain, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the toxic ones, with the same columns."""
    return score_toxicity(docs, chain).where(F.col(f"toxicity.{OVERALL}") < threshold).select("document.*")


def document_toxicity(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Per document: its probability in each category of abuse and whether it counts as toxic."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    chain = fit_toxicity_chain(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score_toxicity(docs, chain).select("document.doc_id", "toxicity.*").withColumn(
        "is_toxic", (F.col(OVERALL) >= threshold).cast("int"))
