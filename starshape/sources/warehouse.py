"""The grades warehouse: seven source tables with declared schemas.

A star schema of one fact table (``grade_facts``) and six dimensions. Every
reader here applies the declared schema instead of inferring one, so a source
column that does not fit its declared type fails the read rather than turning
into nulls.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starshape.session import file_bytes, file_states

_B = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_D = T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "grade_facts": _schema(
        ("student_id", _B), ("academic_history_id", _B), ("program_id", _B),
        ("course_id", _B), ("group_id", _B), ("professor_id", _B),
        ("grade_date_id", _B), ("grade", T.DoubleType()), ("approved", _I),
        ("recorded_at", T.TimestampType()),
    ),
    "students": _schema(
        ("student_id", _B), ("name", _S), ("birthdate", _D), ("nationality", _S),
        ("gender", _S), ("country", _S), ("city", _S),
    ),
    "academic_histories": _schema(
        ("academic_history_id", _B), ("student_id", _B), ("program_id", _B),
        ("start_date", _D), ("end_date", _D), ("status", _S),
    ),
    "course_groups": _schema(
        ("course_id", _B), ("sia_code", _S), ("name", _S), ("credits", _I),
        ("hourly_intensity", _I), ("group_id", _B), ("group_number", _I),
        ("seats", _I), ("hourly_intensity_am", _I), ("hourly_intensity_pm", _I),
    ),
    "professors": _schema(
        ("professor_id", _B), ("name", _S), ("birthdate", _D), ("nationality", _S),
        ("gender", _S), ("status", _S), ("entrance_date", _D), ("retirement_date", _D),
    ),
    "term_dates": _schema(
        ("date_id", _B), ("full_date", _D), ("year", _I), ("semester", _I),
    ),
    "study_programs": _schema(
        ("program_id", _B), ("sia_code", _S), ("name", _S), ("education_level", _S),
        ("department", _S), ("faculty", _S), ("campus", _S),
        ("mandatory_disciplinary_credits", _I), ("mandatory_fundamental_credits", _I),
        ("optional_disciplinary_credits", _I), ("optional_fundamental_credits", _I),
        ("free_choice_credits", _I),
    ),
}

# Primary keys of the dimensions; the fact table has none.
KEYS: dict[str, tuple[str, ...]] = {
    "grade_facts": (),
    "students": ("student_id",),
    "academic_histories": ("academic_history_id",),
    "course_groups": ("course_id", "group_id"),
    "professors": ("professor_id",),
    "term_dates": ("date_id",),
    "study_programs": ("program_id",),
}

TABLES = tuple(SCHEMAS)
# About half a million facts, as stored in Parquet.
FACT_BYTES_PER_TASK = 8 << 20


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one warehouse table from Parquet with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


@dataclass
class Warehouse:
    """The seven tables of one source snapshot, read lazily."""

    spark: SparkSession
    source_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    @property
    def grade_facts(self) -> DataFrame:
        return self.table("grade_facts")

    @property
    def students(self) -> DataFrame:
        return self.table("students")

    @property
    def academic_histories(self) -> DataFrame:
        return self.table("academic_histories")

    @property
    def course_groups(self) -> DataFrame:
        return self.table("course_groups")

    @property
    def professors(self) -> DataFrame:
        return self.table("professors")

    @property
    def term_dates(self) -> DataFrame:
        return self.table("term_dates")

    @property
    def study_programs(self) -> DataFrame:
        return self.table("study_programs")

    def fact_tasks(self) -> int:
        """How many tasks to spread facts over, so that the memory of one does not grow with the table."""
        size = file_bytes(self.spark, table_path(self.source_dir, "grade_facts"))
        return max(int(self.spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(size / FACT_BYTES_PER_TASK))

    def fingerprint(self, names: tuple[str, ...] = TABLES) -> str:
        """A short hash of every source file's path, size and modification time.

        Derived artifacts (stored layouts, exported collections) are cached
        under this fingerprint, so a changed source builds them afresh.
        """
        digest = hashlib.sha1()
        for name in names:
            for state in file_states(self.spark, table_path(self.source_dir, name)):
                digest.update(state.encode())
        return digest.hexdigest()[:16]
