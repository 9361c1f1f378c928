"""CSV records from raw text lines, binding columns by each file's own header.

The raw files arrive as one row per physical line (``file_name``, ``line_no``,
``line``).  Line 1 of each file is its header, whose names bind columns: files
may reorder columns, add unknown ones or lack one.  Fields are parsed with
Spark's CSV reader (``from_csv``: quotes, doubled inner quotes, commas inside
quotes), positionally, and each target column takes the field at the position
its name has in that file's header.

A trailing carriage return is dropped from every line and a byte-order mark
from the header; empty lines are skipped; missing trailing fields and empty
fields are NULL; extra fields are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowage.operators.keys import Keyed, assign_dense_key

UNIT_COLUMNS = ("facilityName", "unitNumber", "unitSize", "unitType")
RENT_ROLL_COLUMNS = (
    "facilityName", "unitNumber", "firstName", "lastName", "phone", "email",
    "rentStartDate", "rentEndDate", "monthlyRent", "currentRentOwed",
)

CSV_OPTIONS = {"escape": '"', "quote": '"', "mode": "PERMISSIVE"}


def _fields(text: Column, width: int) -> Column:
    schema = ", ".join(f"c{i} STRING" for i in range(width))
    parsed = F.from_csv(text, schema, CSV_OPTIONS)
    return F.array(*[parsed[f"c{i}"] for i in range(width)])


def bind_by_header(records: DataFrame, headers: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """The records with ``columns`` for their ``fields``: each from the place its name has in the file's ``header``.

    The places are looked up once per file, not once per record.
    """
    places = F.array(*[F.array_position(F.col("header"), F.lit(c)).cast("int") for c in columns])
    others = [c for c in records.columns if c != "fields"]

    def column(i: int, name: str) -> Column:
        value = F.get(F.col("fields"), F.get(F.col("places"), F.lit(i)) - 1)
        return F.when(value != "", value).alias(name)

    placed = records.join(headers.select("file_name", places.alias("places")), "file_name")
    return placed.select(*others, *[column(i, c) for i, c in enumerate(columns)])


def read_csv_lines(lines: DataFrame, file_prefix: str, columns: tuple[str, ...]) -> Keyed:
    """Records of every file whose name starts with ``file_prefix``, keyed 1..N by (file_name, line_no).

    Output: id, file_name, line_no and ``columns`` as text.
    """
    picked = lines.where(F.col("file_name").startswith(file_prefix))
    text = F.regexp_replace(F.col("line"), "\r$", "")
    cleaned = picked.select("file_name", "line_no", text.alias("text"))
    header_text = cleaned.where(F.col("line_no") == 1).select(
        "file_name", F.regexp_replace("text", "^\ufeff", "").alias("text")
    )
    # The widest header bounds the fields any name can bind to.
    widest = header_text.agg(F.max(F.size(F.split("text", ",", -1)))).first()[0]
    width = max(int(widest or 1), 1)
    headers = header_text.select("file_name", _fields(F.col("text"), width).alias("header")).dropDuplicates(["file_name"])

    records = cleaned.where((F.col("line_no") > 1) & (F.col("text") != "")).select(
        "file_name", "line_no", _fields(F.col("text"), width).alias("fields")
    )
    shaped = bind_by_header(records, headers, columns)
    keyed = assign_dense_key(shaped, ["file_name", "line_no"], "id", dedup_on=["file_name", "line_no"], label="csv-records")
    return Keyed(keyed.df.select("id", "file_name", "line_no", *columns), keyed.rows)


# Export column names for each CSV header name, so CSV records stage like export rows.
EXPORT_NAMES = {
    "facilityName": "facility_name",
    "unitNumber": "unit_number",
    "unitSize": "unit_size",
    "unitType": "unit_type",
    "firstName": "first_name",
    "lastName": "last_name",
    "phone": "phone",
    "email": "email",
    "rentStartDate": "rent_start_date",
    "rentEndDate": "rent_end_date",
    "monthlyRent": "monthly_rent",
    "currentRentOwed": "current_rent_owed",
}


def as_export_rows(records: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """CSV records renamed to the export layout, with ``id`` standing in for ``line_id``."""
    return records.select(
        F.col("id").alias("line_id"), "file_name", "line_no", *[F.col(c).alias(EXPORT_NAMES[c]) for c in columns]
    )
