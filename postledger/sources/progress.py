"""Track completed steps so that an interrupted job can resume."""

from pyspark.sql import SparkSession

from postledger.sources.files import HadoopFiles

_SUFFIX = ".json"


class ProgressStore:
    """A directory with one JSON marker file per completed step."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._files = HadoopFiles(spark)
        self._path = path

    def finished(self) -> set[str]:
        """Return the names of all completed steps."""
        return {
            name.removesuffix(_SUFFIX)
            for name in self._files.names(self._path, f"*{_SUFFIX}")
        }

    def record(self, step: object, **details: object) -> None:
        """Mark a step as completed. Idempotent: an existing marker is never overwritten."""
        path = f"{self._path}/{step}{_SUFFIX}"
        if not self._files.exists(path):
            self._files.write_json(path, details)
