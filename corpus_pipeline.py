"""Five-stage pipeline that turns raw documents into a shuffled training mixture.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir``
is the directory of corpus tables. All but the last stage preserve the input columns, regardless of
their names, and empty input produces empty output. Each result is written as Parquet and read back,
so losing an executor only requires recomputing tasks of the current stage.

Run it with ``spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliomill.llm.decontamination import flag_contamination
from bibliomill.llm.language import fit_language_id_model, identify_language
from bibliomill.llm.line_dedup import remove_repeated_lines
from bibliomill.llm.mixing import mix_sources
from bibliomill.llm.queries import read_corpus_table
from bibliomill.llm.simhash import drop_near_duplicates
from bibliomill.session import build_session, create_scratch_folder
from bibliomill.sources.tables import write_table

MIN_LANGUAGE_SCORE = 0.65
MIN_LANGUAGE_FIT = 0.0


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language can't be identified, including texts that are null, empty or have no letters.

    The model is trained on documents with a ``lang`` label and applied to all documents, leaving ``lang``
    unchanged. A text is dropped if its prediction has low confidence or no language fits better than noise.
    If there are no labels, every text containing a letter is kept. Duplicate rows are preserved.
    """
    model = fit_language_id_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    is_identified = (F.col("lang_score") >= MIN_LANGUAGE_SCORE) & (
        F.col("lang_fit") >= MIN_LANGUAGE_FIT
    )
    return _unpack_metadata(
        identify_language(_pack_metadata(docs), model).filter(is_identified)
    )


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen runs of lines, update ``n_chars``, and drop documents that become blank.

    Rows with no removed lines pass through, including null and empty texts. Duplicate rows get the same result.
    """
    cleaned_df = remove_repeated_lines(_pack_metadata(docs))
    is_unchanged = F.col("removed_lines") == 0
    n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text"))
    filtered_df = cleaned_df.filter(is_unchanged | F.col("text").rlike(r"\S"))
    return _unpack_metadata(
        filtered_df.withColumn("row", F.col("row").withField("n_chars", n_chars))
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row per SimHash group. Identical rows and texts without words are also deduplicated."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a ``benchmark`` passage. Null or empty texts and duplicate rows are preserved."""
    flagged_df = flag_contamination(
        _pack_metadata(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _unpack_metadata(flagged_df.filter(~F.col("contaminated")))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample and shuffle documents, weighting each source (including null) by the square root of its size."""
    return mix_sources(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", delete_repeated_lines),
    ("simhash_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the training mixture.

    Each stage writes to a new subdirectory of ``output_dir`` named after the stage. ``output_dir``
    defaults to a temporary directory that exists for the lifetime of the application.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    output_dir = output_dir or create_scratch_folder(spark)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


def main() -> None:
    """Run all stages from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn a table of documents into a training mixture."
    )
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the results of the stages")
    args = parser.parse_args()
    mixture_df = run(build_session(), args.corpus, args.output)
    print(f"Wrote {mixture_df.count()} documents to {args.output}/{STAGES[-1][0]}")


def _pack_metadata(docs: DataFrame) -> DataFrame:
    """Pack each row into a struct, with its text blanked, so columns added by operators can't overwrite it."""
    return docs.select(
        F.struct("*").withField("text", F.lit("")).alias("row"), "doc_id", "text"
    )


def _unpack_metadata(packed_df: DataFrame) -> DataFrame:
    return packed_df.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


if __name__ == "__main__":
    main()
