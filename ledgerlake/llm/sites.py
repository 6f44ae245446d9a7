"""Quality classifier with site priors: hierarchical empirical Bayes.

The evidence of a document alone is combined with what its site and the part
of the site it lies in have published. Site and section means are shrunk
towards the level above in proportion to how few documents support them, with
strengths estimated from the data. Only sums per section are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.common import saved, table
from ledgerlake.llm.evidence import ClassModel, fit_classes


def _logit(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def _strength(groups: DataFrame, total: str, n: str, mean: float) -> float:
    """Documents that the level above is worth, by the method of moments:
    small where groups differ more than their sampling error explains."""
    row = groups.agg(F.sum(F.col(n) * F.pow(F.col(total) / F.col(n) - mean, 2)).alias("between"),
                     F.count("*").alias("groups"), F.sum(n).alias("n"), F.sum(F.col(n) * F.col(n)).alias("n2")).first()
    if not row["groups"] or row["groups"] < 2:
        return 1e4
    noise = mean * (1 - mean)
    spread = (row["between"] - (row["groups"] - 1) * noise) / max(1e-9, row["n"] - row["n2"] / row["n"])
    return min(1e4, max(2.0, noise / max(spread, 1e-9) - 1))


def site_priors(scored: DataFrame) -> tuple[DataFrame, float]:
    """scored: host, section and p_document. Returns the shrunken share of good
    documents of every section and its site (h, s, site_prior, section_prior),
    and the share over all."""
    sections = saved(scored.groupBy("host", "section").agg(F.sum("p_document").alias("good"), F.count("*").alias("n")), "sections")
    hosts = sections.groupBy(F.col("host").alias("h")).agg(F.sum("good").alias("host_good"), F.sum("n").alias("host_n"))
    whole = sections.agg(F.sum("good"), F.sum("n")).first()
    mean = min(1 - 1e-4, max(1e-4, whole[0] / whole[1])) if whole[1] else 0.5
    host_strength = _strength(hosts, "host_good", "host_n", mean)
    section_strength = _strength(sections, "good", "n", mean)
    site = (F.col("host_good") + host_strength * mean) / (F.col("host_n") + host_strength)
    return sections.join(hosts, F.col("host").eqNullSafe(F.col("h"))).select(
        "h", F.col("section").alias("s"), site.alias("site_prior"),
        ((F.col("good") + section_strength * site) / (F.col("n") + section_strength)).alias("section_prior")), mean


def with_quality(scored: DataFrame, priors: DataFrame, mean: float) -> DataFrame:
    """The rows of scored with their priors and p_quality, which adds the
    section's odds, against those of all documents, to the document's own."""
    odds = _logit(F.col("p_document")) + _logit(F.col("section_prior")) - _logit(F.lit(mean))
    return (scored.join(priors, F.col("host").eqNullSafe(F.col("h")) & F.col("section").eqNullSafe(F.col("s")))
            .withColumn("p_quality", 1 / (1 + F.exp(-odds))).drop("h", "s"))


def _scores(documents: DataFrame, model: ClassModel, text: str, host: str, section: str, *keep: Column) -> DataFrame:
    return model.posteriors(documents.select(
        *keep, F.col(text).alias("text"), F.col(host).alias("host"), F.col(section).alias("section"))) \
        .drop("text").withColumnRenamed("p_clean", "p_document")


def site_quality(documents: DataFrame, model: ClassModel, id_column: str = "doc_id", text: str = "text",
                 host: str = "source", section: str = "lang", threshold: float = 0.5) -> DataFrame:
    """One row per document: p_document, site_prior, section_prior, p_quality
    and keep (p_quality at or over the threshold).

    Null hosts and sections are groups of their own; a document without text
    is judged by the same evidence as an empty one. Repeated rows count as
    often as they occur. Other columns are not read.
    """
    scored = saved(_scores(documents, model, text, host, section, F.col(id_column).alias("doc_id"))
                   .select("doc_id", "host", "section", "p_document"), "scores")
    return (with_quality(scored, *site_priors(scored))
            .select(F.col("doc_id").alias(id_column), "p_document", "site_prior", "section_prior", "p_quality")
            .withColumn("keep", F.col("p_quality") >= threshold))


def good_documents(documents: DataFrame, model: ClassModel, text: str = "text", host: str = "source",
                   section: str = "lang", threshold: float = 0.5) -> DataFrame:
    """The rows that site_quality keeps, with all their columns. The text is
    scored twice rather than shuffled."""
    scored = _scores(documents, model, text, host, section, F.struct("*").alias("row"))
    priors = site_priors(scored.select("host", "section", "p_document"))
    return with_quality(scored, *priors).where(F.col("p_quality") >= threshold).select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Site-aware quality of the documents table, trained on its labels."""
    documents = table(spark, folder, "documents")
    return site_quality(documents, fit_classes(documents, table(spark, folder, "labels")))
