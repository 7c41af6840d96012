"""Sales report parameters, loaded from YAML files."""

import sys
from collections.abc import Mapping
from dataclasses import dataclass

import yaml
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillworks.functions.amounts import DEFAULT_THRESHOLD
from tillworks.sources import filesystem
from tillworks.sources.folders import is_packed, read_folder
from tillworks.sources.sinks import validate_output_name

DEFAULT_REPORT_NAME = "reporte.csv"
BASE_PARAMETERS_FILE = "base.yaml"


@dataclass(frozen=True)
class ReportParameters:
    """The minimum sale amount to report, and the report name."""

    threshold: float = DEFAULT_THRESHOLD
    report_name: str = DEFAULT_REPORT_NAME

    @classmethod
    def from_mapping(cls, values: object) -> "ReportParameters":
        """Read and validate ``umbral_monto`` and ``reporte_nombre``. Defaults apply only to missing keys."""
        if not isinstance(values, Mapping):
            raise ValueError("The parameters are not a mapping")
        threshold = values.get("umbral_monto", DEFAULT_THRESHOLD)
        if (
            type(threshold) not in (int, float)
            or not abs(threshold) <= sys.float_info.max
        ):
            raise ValueError(f"umbral_monto must be a finite number, not {threshold!r}")
        return cls(
            float(threshold),
            validate_output_name(values.get("reporte_nombre", DEFAULT_REPORT_NAME)),
        )

    @classmethod
    def from_yaml(cls, text: str) -> "ReportParameters":
        """Parse and validate the contents of a YAML parameter file."""
        try:
            return cls.from_mapping(yaml.safe_load(text))
        except yaml.YAMLError as error:
            raise ValueError(f"The parameters are not valid YAML: {error}") from error


def load_parameters(spark: SparkSession, path: str) -> ReportParameters:
    """Load parameters from the YAML file at ``path``, or from its base.yaml if ``path`` is a folder.

    Raises if the file is missing or invalid.
    """
    is_folder = is_packed(path) or not filesystem.is_file(spark, path)
    file_name = BASE_PARAMETERS_FILE if is_folder else str(path).rpartition("/")[2]
    file_row = read_folder(spark, path).filter(col("file_name") == file_name).first()
    if file_row is None:
        raise FileNotFoundError(f"No parameter file named {file_name}")
    return ReportParameters.from_yaml(file_row.body)


def read_all_parameters(files: DataFrame) -> dict[str, ReportParameters | None]:
    """Map each file name to its parsed parameters, or to None if the file is invalid."""

    def try_parse(text: str) -> ReportParameters | None:
        try:
            return ReportParameters.from_yaml(text)
        except ValueError:
            return None

    return {row.file_name: try_parse(row.body) for row in files.toLocalIterator()}
