"""Fixed schemas of the master tables and of the raw dump elements."""

from __future__ import annotations

from pyspark.sql import types as T

CONTRIBUTOR = T.StructType([
    T.StructField("r_username", T.StringType(), False),
    T.StructField("r_contributor_id", T.LongType(), False),
    T.StructField("r_contributor_ip", T.StringType(), True),
])

TEXT = T.StructType([
    T.StructField("r_text_id", T.LongType(), False),
    T.StructField("r_text_bytes", T.LongType(), False),
])

REVISION = T.StructType([
    T.StructField("r_id", T.LongType(), False),
    T.StructField("r_parent_id", T.LongType(), False),
    T.StructField("r_timestamp", T.LongType(), False),
    T.StructField("r_contributor", CONTRIBUTOR, False),
    T.StructField("r_minor", T.StringType(), True),
    T.StructField("r_comment", T.StringType(), True),
    T.StructField("r_model", T.StringType(), True),
    T.StructField("r_format", T.StringType(), True),
    T.StructField("r_text", TEXT, False),
    T.StructField("r_sha1", T.StringType(), True),
])

# Master history: one row per page, revisions nested in dump order.
HISTORY = T.StructType([
    T.StructField("h_title", T.StringType(), False),
    T.StructField("h_namespace", T.LongType(), False),
    T.StructField("h_id", T.LongType(), False),
    T.StructField("h_revisions", T.ArrayType(REVISION, False), False),
])

# Master links: a directed edge from a page id to a target title.
PAGELINKS = T.StructType([
    T.StructField("pl_from", T.LongType(), False),
    T.StructField("pl_namespace", T.LongType(), False),
    T.StructField("pl_title", T.StringType(), False),
    T.StructField("pl_from_namespace", T.LongType(), False),
])

# Flat view of the history: one row per revision, r_pos its 1-based place.
FLAT_HISTORY_COLUMNS = [
    "h_title", "h_namespace", "h_id", "r_pos", "r_id", "r_parent_id",
    "r_timestamp", "r_username", "r_contributor_id", "r_contributor_ip",
    "r_minor", "r_comment", "r_model", "r_format", "r_text_id",
    "r_text_bytes", "r_sha1",
]

# A raw <page> element as read by from_xml; "_" prefixes an attribute.
RAW_PAGE_DDL = (
    "title STRING, ns BIGINT, id BIGINT, redirect STRUCT<_title: STRING>, "
    "revision ARRAY<STRUCT<id: BIGINT, parentid: BIGINT, timestamp: STRING, "
    "contributor: STRUCT<username: STRING, id: BIGINT, ip: STRING, _deleted: STRING>, "
    "minor: STRING, comment: STRING, model: STRING, format: STRING, "
    "text: STRUCT<_id: BIGINT, _bytes: BIGINT, _deleted: STRING>, sha1: STRING>>, "
    "_corrupt_record STRING"
)

# Avro schemas of the master tables (the writer and reader schema on disk).
HISTORY_AVRO = """{
  "type": "record", "name": "History", "namespace": "wikisift",
  "fields": [
    {"name": "h_title", "type": "string"},
    {"name": "h_namespace", "type": "long"},
    {"name": "h_id", "type": "long"},
    {"name": "h_revisions", "type": {"type": "array", "items": {
      "type": "record", "name": "Revision", "fields": [
        {"name": "r_id", "type": "long"},
        {"name": "r_parent_id", "type": "long", "default": -911},
        {"name": "r_timestamp", "type": "long"},
        {"name": "r_contributor", "type": {"type": "record", "name": "Contribution", "fields": [
          {"name": "r_username", "type": "string", "default": "No name"},
          {"name": "r_contributor_id", "type": "long", "default": -911},
          {"name": "r_contributor_ip", "type": ["null", "string"]}]}},
        {"name": "r_minor", "type": ["null", "string"]},
        {"name": "r_comment", "type": ["null", "string"]},
        {"name": "r_model", "type": ["null", "string"]},
        {"name": "r_format", "type": ["null", "string"]},
        {"name": "r_text", "type": {"type": "record", "name": "Text", "fields": [
          {"name": "r_text_id", "type": "long"},
          {"name": "r_text_bytes", "type": "long"}]}},
        {"name": "r_sha1", "type": ["null", "string"]}]}}}
  ]
}"""

PAGELINKS_AVRO = """{
  "type": "record", "name": "Pagelinks", "namespace": "wikisift",
  "fields": [
    {"name": "pl_from", "type": "long"},
    {"name": "pl_namespace", "type": "long"},
    {"name": "pl_title", "type": "string"},
    {"name": "pl_from_namespace", "type": "long"}
  ]
}"""


def same_shape(actual: T.DataType, expected: T.DataType) -> bool:
    """True when two types have the same field names, types and nesting.

    Nullability is ignored: Parquet files mark every column nullable.
    """
    if isinstance(expected, T.StructType):
        if not isinstance(actual, T.StructType) or len(actual.fields) != len(expected.fields):
            return False
        return all(a.name == e.name and same_shape(a.dataType, e.dataType)
                   for a, e in zip(actual.fields, expected.fields))
    if isinstance(expected, T.ArrayType):
        return isinstance(actual, T.ArrayType) and same_shape(actual.elementType, expected.elementType)
    return type(actual) is type(expected)
