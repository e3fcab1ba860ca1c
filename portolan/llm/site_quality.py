"""Document quality from the text's own evidence and from what is known about its site.

A logistic classifier over hashed words and word shapes gives each text a probability of being good. Sites and the
sections below them then get posteriors by hierarchical empirical Bayes: a section's mean is drawn towards its site's, and that
towards the mean of all documents, the more so the fewer documents it has. How strongly follows from how much
the means really differ. The verdict adds the section's log-odds to the text's.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.llm.stored import stored
from portolan.session import prepare

#: Labelled documents that the classifier is fitted on, chosen by hash. All documents are scored and counted.
TRAINING_ROWS = 20_000
FEATURES = 1 << 18


def _features(docs: DataFrame) -> DataFrame:
    """``docs`` with the vector ``features``: which words, shapes of words and degree of repetition a text has."""
    text = F.coalesce("text", F.lit(""))
    shapes = F.regexp_replace(F.regexp_replace(F.regexp_replace(text, r"\p{Ll}+", "a"), r"\p{Lu}+", "A"), r"\p{N}+", "0")
    words, space = F.split(F.lower(text), r"\s+"), r"\s+"
    variety = F.floor(10 * F.size(F.array_distinct(words)) / F.size(words)).cast("string")
    terms = F.concat(F.array_distinct(words), F.array_distinct(F.split(shapes, space)), F.array(F.concat(F.lit("variety "), variety)))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="_terms", outputCol="features").transform(docs.withColumn("_terms", terms))


def fit(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> LogisticRegressionModel | None:
    """The text classifier, or None if the labels (doc_id, good) don't hold both verdicts."""
    chosen = (
        labels.where("doc_id is not null and good is not null").groupBy("doc_id").agg(F.min(F.col("good").cast("double")).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows))
    rows = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))  # at most training_rows ids
    if rows.select("label").distinct().count() < 2:
        return None
    return LogisticRegression(maxIter=30, regParam=0.01, standardization=False).fit(_features(rows).select("features", "label"))


def _log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def _strength(groups: DataFrame, prior: Column) -> float:
    """How many documents the prior of groups (n, total) counts for, by the spread of their means around it."""
    n, mean = F.col("n"), F.col("total") / F.col("n")
    noise = F.sum(prior * (1 - prior))
    found = groups.agg(
        (F.sum(n * (mean - prior) ** 2) - noise).alias("spread"), (F.sum(n) - F.sum(n * n) / F.sum(n)).alias("weight"),
        F.avg(prior * (1 - prior)).alias("variance")).head()
    if not found["weight"] or found["spread"] <= 0:
        return 1000.0
    return min(1000.0, max(1.0, found["variance"] * found["weight"] / found["spread"] - 1))


def judge_documents(docs: DataFrame, labels: DataFrame, site: str = "source", section: str = "lang") -> DataFrame:
    """doc_id, ``text_quality``, ``site_quality``, ``quality`` (0 to 1) and ``kept`` (at least one half), for each row.

    ``labels`` holds doc_id and the boolean ``good``; a document with both verdicts counts as bad. With fewer than two
    verdicts every text is as good as not. Null texts count as empty. Rows without a site or section form one
    of their own. A document's own text doesn't count towards the quality of its site.
    """
    prepare(docs.sparkSession)
    rows = docs.select("doc_id", "text", F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"),
                       F.coalesce(F.col(section).cast("string"), F.lit("")).alias("section"))
    model = fit(rows, labels)
    if model is None:
        scored = rows.withColumn("p", F.lit(0.5))
    else:
        scored = model.transform(_features(rows)).withColumn("p", vector_to_array("probability")[1])
    bounded = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), F.col("p")))
    scored = stored(scored.select("doc_id", "site", "section", bounded.alias("p")))

    sections = stored(scored.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum("p").alias("total")))
    sites = sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    overall = sites.agg(F.sum("total") / F.sum("n")).head()[0] or 0.5
    mean = F.lit(float(overall))
    weight = _strength(sites, mean)
    known = sites.select("site", F.col("n").alias("site_n"), F.col("total").alias("site_total"),
                         ((F.col("total") + weight * mean) / (F.col("n") + weight)).alias("prior"))
    nested = sections.join(known, "site")
    own = _strength(nested, F.col("prior"))
    # Each document is judged by the others alone, in its section as in its site.
    prior = (F.col("site_total") - F.col("p") + weight * mean) / (F.col("site_n") - 1 + weight)
    others = (F.col("total") - F.col("p") + own * prior) / (F.col("n") - 1 + own)
    judged = scored.join(nested, ["site", "section"]).withColumn("site_quality", others)
    odds = _log_odds(F.col("p")) + _log_odds(F.col("site_quality")) - _log_odds(mean)
    return judged.select("doc_id", F.col("p").alias("text_quality"), "site_quality", (1 / (1 + F.exp(-odds))).alias("quality")).withColumn(
        "kept", F.col("quality") >= 0.5)
