"""Word count jobs that read files or a table and write folders of sorted ``word<TAB>count`` lines.

Jobs return the counts as written to their output on success, and raise on failure.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliomill.errors import OutputExistsError, UnfinishedOutputError
from bibliomill.functions.paths import parent_folder
from bibliomill.operators.word_count import count_words
from bibliomill.session import cached, materialize
from bibliomill.sources.count_files import read_count_lines, read_counts, write_counts
from bibliomill.sources.filesystem import Location, require_new_folder
from bibliomill.sources.folders import read_lines
from bibliomill.sources.store import CommitLog, unique_folder_name

_ATTEMPT = "attempt"


def run_word_count(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    *,
    strip_punctuation: bool = True,
    lowercase: bool = False,
    max_split_bytes: int | None = None,
    input_format: str | None = None,
) -> DataFrame:
    """Count words in a text file, a folder of text files or a table's ``line`` column, and write to a new folder."""
    lines = read_lines(spark, input_path, max_split_bytes, input_format)
    write_counts(
        count_words(lines, strip_punctuation=strip_punctuation, lowercase=lowercase),
        output_folder,
    )
    return read_counts(spark, output_folder)


class RestartableWordCount:
    """A word count job that can be safely restarted after an interruption at any point.

    Each attempt writes to its own staging subfolder, which becomes the output only once committed.
    Replacing an output commits a new subfolder and leaves the previous one for existing readers.
    """

    def __init__(self, spark: SparkSession, output_folder: str):
        self._spark = spark
        self._folder = output_folder
        self._log = CommitLog(spark, output_folder)

    def run(self, counts: DataFrame, replace: bool = False) -> DataFrame:
        """Write and commit ``counts``. Raise if a committed output exists, unless ``replace`` is set."""
        num_commits = len(self._log)
        if num_commits and not replace:
            raise OutputExistsError(
                f"{self._folder} holds a finished word count; ask to replace it."
            )
        attempt = self.stage(counts)
        self._log.record(attempt, {"folder": attempt}, after=num_commits)
        (Location(self._spark, self._folder) / attempt / "_SUCCESS").create_text("")
        return self.read()

    def stage(self, counts: DataFrame) -> str:
        """Write ``counts`` without committing them, and return the attempt's name."""
        attempt = unique_folder_name(_ATTEMPT)
        write_counts(counts, f"{self._folder}/{attempt}", mark_success=False)
        return attempt

    def finished_folder(self) -> str:
        """Return the output folder of the latest committed attempt."""
        commit_metadata = self._log.note()
        if commit_metadata is None:
            raise UnfinishedOutputError(
                f"No word count has finished in {self._folder}."
            )
        return f"{self._folder}/{commit_metadata['folder']}"

    def read(self) -> DataFrame:
        """Read the latest committed counts."""
        return read_counts(self._spark, self.finished_folder())


def write_counts_per_folder(lines: DataFrame, output_root: str) -> None:
    """Write raw word counts partitioned by the MD5 hash of the parent folder of ``file_path``.

    An input folder with no words gets an empty output partition.
    """
    keyed_lines = lines.withColumn("input", F.md5(parent_folder("file_path")))
    write_counts(
        count_words(keyed_lines, strip_punctuation=False, by=["input"]),
        output_root,
        subfolder_by="input",
    )
    root = Location(lines.sparkSession, output_root)
    for (folder_hash,) in keyed_lines.select("input").distinct().toLocalIterator():
        (root / f"input={folder_hash}" / "_SUCCESS").create_text("")


def merge_count_folders(
    spark: SparkSession, folders: Sequence[str], output_folder: str, rejects_folder: str
) -> DataFrame:
    """Merge all word count outputs found recursively in ``folders`` into a new output.

    For a restartable count at any depth, only the latest committed attempt is read. An incomplete
    output raises :class:`UnfinishedOutputError`, and outputs listed more than once are deduplicated.
    Lines that don't match ``word<TAB>count`` are written to a table in ``rejects_folder``. Returns the
    merged counts with ``outputs``, the number of folders that contain each word.
    """
    require_new_folder(spark, output_folder)
    require_new_folder(spark, rejects_folder)
    path_patterns = {
        output.pattern
        for folder in folders
        for output in _find_committed_outputs(spark, Location(spark, folder))
    }
    with cached(read_count_lines(spark, sorted(path_patterns))) as lines:
        lines.filter(F.col("word").isNull()).select("folder", "line").write.parquet(
            rejects_folder
        )
        merged = materialize(
            lines.dropna(subset=["word"])
            .groupBy("word")
            .agg(
                F.sum("count").alias("count"),
                F.count_distinct("folder").alias("outputs"),
            )
        )
    write_counts(merged, output_folder)
    return merged


def _find_committed_outputs(
    spark: SparkSession, folder: Location
) -> Iterator[Location]:
    """Recursively yield the committed leaf folders in ``folder``, plus any files alongside subfolders."""
    if not folder.exists():
        raise FileNotFoundError(f"{folder.path} does not exist.")
    subfolders = folder.subfolder_names()
    if "_temporary" in subfolders:
        raise UnfinishedOutputError(
            f"The word count in {folder.path} has not finished."
        )
    if any(name.startswith(f"{_ATTEMPT}-") for name in subfolders):
        yield Location(
            spark, RestartableWordCount(spark, folder.path).finished_folder()
        )
    elif not subfolders:
        yield folder
    else:
        for name in folder.names():
            if not name.startswith(("_", ".")):
                yield from _find_committed_outputs(spark, folder / name)
