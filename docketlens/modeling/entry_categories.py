"""Categories of docket entries, learned from how their descriptions open."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketlens.session import shared_dir

#: Words at the start of a description that say what the entry is. The attachments
#: listed after them name entries of other kinds.
OPENING = 8
HOLDOUT_MODULUS = 5
#: Added to each count. With more terms than a rare category has entries, one each
#: would outweigh all that is known of it.
SMOOTHING = 0.001


def opening_terms(description: Column) -> Column:
    """The first words of a description and each two neighbours among them, in lower
    case. Numbers and punctuation don't count; a null has none."""
    words = F.slice(F.regexp_extract_all(F.lower(F.coalesce(description, F.lit(""))), F.lit(r"(\p{L}+)"), 1), 1, OPENING)
    following = F.slice(words, 2, OPENING)
    pairs = F.zip_with(words, following, lambda a, b: F.when(b.isNotNull(), F.concat_ws(" ", a, b)))
    return F.concat(words, F.array_compact(pairs))


def labelled_entries(filings: DataFrame) -> DataFrame:
    """(filing_id, label, terms), one row per entry.

    ``label`` is the category that all of an entry's rows with one agree on, whatever its
    case and outer white space, else null. Of several descriptions the last in
    alphabetical order counts. Only openings are shuffled, not whole descriptions.
    """
    category = F.regexp_replace(F.lower("category"), r"(?U)^\s+|\s+$", "")
    category = F.when(category != "", category)
    return (filings.select("filing_id", category.alias("category"), opening_terms(F.col("description")).alias("terms"))
            .groupBy("filing_id").agg(F.min("category").alias("least"), F.max("category").alias("most"), F.max("terms").alias("terms"))
            .select("filing_id", F.when(F.col("least") == F.col("most"), F.col("least")).alias("label"), "terms"))


def fill_entry_categories(filings: DataFrame, features: int = 1 << 16) -> DataFrame:
    """(filing_id, label, predicted): each entry's category as delivered and as a naive
    Bayes model reads it from the description.

    The model learns from labelled entries whose id is not a multiple of five, so the
    others tell how good it is. It is a table of ``features`` counts per category, summed
    up in one pass, and comes out the same on every run. An entry without a description
    gets the most frequent category. Without any labelled entry to learn from,
    ``predicted`` is null.
    """
    shared_dir(filings.sparkSession)
    entries = labelled_entries(filings).checkpoint()
    known = entries.where(F.col("label").isNotNull() & (F.col("filing_id") % HOLDOUT_MODULUS != 0))
    if known.isEmpty():
        return entries.select("filing_id", "label", F.lit(None).cast("string").alias("predicted"))
    indexer = StringIndexer(inputCol="label", outputCol="label_ix", stringOrderType="alphabetAsc").fit(known)
    model = Pipeline(stages=[HashingTF(inputCol="terms", outputCol="counts", numFeatures=features, binary=True),
                             NaiveBayes(featuresCol="counts", labelCol="label_ix", smoothing=SMOOTHING)]).fit(indexer.transform(known))
    names = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)
    return names.transform(model.transform(entries)).select("filing_id", "label", "predicted")
