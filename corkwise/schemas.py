"""Schemas of every table that the library reads or writes."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The fields of a review export, in file order.
RAW_COLUMNS = (
    "id",
    "country",
    "description",
    "designation",
    "points",
    "price",
    "province",
    "region_1",
    "region_2",
    "taster_name",
    "taster_twitter_handle",
    "title",
    "variety",
    "winery",
)
CONTENT_COLUMNS = RAW_COLUMNS[1:]
MEASURES = ("points", "price")
CATEGORY_COLUMNS = (
    "country",
    "province",
    "region_1",
    "taster_name",
    "variety",
    "winery",
)

# Record lineage: the source file, the starting byte offset of the input split, and a row number
# that is consecutive within the split.
ORIGIN_COLUMNS = {
    "source_file": "string",
    "source_offset": "bigint",
    "source_row": "bigint",
}

# Column length limits. Parquet does not enforce them, so audits report the values that exceed them.
MAX_NUMBER_CHARS = 50
MAX_NAME_CHARS = 255
MAX_DESCRIPTION_BYTES = 65_535

PRICE_TYPE = DecimalType(10, 2)

_KEY = LongType()
_TEXT = StringType()
_RAW_FIELDS = dict.fromkeys(RAW_COLUMNS, _TEXT)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Parent tables come before child tables, and the first column of each table is its primary key.
WAREHOUSE_SCHEMAS = {
    "countries": _schema(country_id=_KEY, name=_TEXT),
    "provinces": _schema(province_id=_KEY, name=_TEXT, country_id=_KEY),
    "regions": _schema(region_id=_KEY, name=_TEXT, province_id=_KEY),
    "varieties": _schema(variety_id=_KEY, name=_TEXT),
    "tasters": _schema(taster_id=_KEY, name=_TEXT, twitter_handle=_TEXT),
    "wineries": _schema(winery_id=_KEY, name=_TEXT),
    "reviews": _schema(
        review_id=_KEY,
        title=_TEXT,
        description=_TEXT,
        points=IntegerType(),
        price=PRICE_TYPE,
        designation=_TEXT,
        region_id=_KEY,
        variety_id=_KEY,
        taster_id=_KEY,
        winery_id=_KEY,
    ),
}

SCHEMAS = {
    "raw_reviews": _schema(**_RAW_FIELDS),
    "review_files": _schema(file_id=_KEY, file_name=_TEXT, content=BinaryType()),
    "review_feed": _schema(
        delivery_id=_KEY,
        received_at=TimestampType(),
        published_at=TimestampType(),
        **_RAW_FIELDS,
    ),
    **WAREHOUSE_SCHEMAS,
}
