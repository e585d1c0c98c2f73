"""Query that combines all four analyses in one run."""

from pyspark.sql import DataFrame, SparkSession

from bibliomill.jobs.analysis import OUTPUT_NAMES, CorpusAnalysis
from bibliomill.plans import inputs


def corpus_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write six result tables, stopping halfway and resuming, and return their control totals."""
    input_path = inputs.books_path(data_dir)
    output_path = inputs.new_output_path(spark)
    CorpusAnalysis(spark, input_path, output_path).run(
        OUTPUT_NAMES[: len(OUTPUT_NAMES) // 2]
    )
    resumed_job = CorpusAnalysis(spark, input_path, output_path)
    resumed_job.run()
    return resumed_job.control_totals()
