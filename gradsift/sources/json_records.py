"""Loose JSON record files: whole JSON documents, JSON lines, or either.

Files arrive as rows ``(file_path, body)``; ``read_record_files`` builds those rows from
a folder. Each body is parsed with ``try_parse_json`` into Spark's VARIANT type; shapes
are told apart with ``try_variant_get`` and records come out as ``map<string,string>``
(strings as they are, numbers and nested values as JSON text, JSON null as NULL). All
per-file work stays inside the file's own row, so record positions need no window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradsift.functions.text import strip_ws
from gradsift.session import cut_lineage

_ARRAY = "array<variant>"
_OBJECT = "map<string,variant>"


def _as_array(v: Column) -> Column:
    return F.try_variant_get(v, "$", _ARRAY)


def _as_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", _OBJECT)


def variant_text(v: Column) -> Column:
    """A JSON value as text: strings unquoted, JSON null as NULL, others as JSON."""
    as_string = F.try_variant_get(v, "$", "string")
    is_string = F.schema_of_variant(v) == F.lit("STRING")
    return (F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("string"))
             .when(is_string, as_string)
             .otherwise(F.to_json(v)))


def record_map(v: Column) -> Column:
    """A JSON object as ``map<string,string>``."""
    return F.transform_values(_as_object(v), lambda _k, x: variant_text(x))


def parse_single(text: Column) -> Column:
    """The text's one JSON value as VARIANT, else NULL.

    ``try_parse_json`` ignores what follows the first value, so the text is put into an
    array in front of an end marker: exactly two elements, the marker last, mean that the
    parser read all of the text as one value. Duplicate keys and malformed text give NULL.
    """
    marker = F.concat(F.lit("end of text "), F.length(text).cast("string"))
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit('\n,"'), marker, F.lit('"]')))
    # The parsed array is bound once through a one-element array, so the size test
    # and the element access do not parse the text twice.
    return F.transform(F.array(_as_array(wrapped)),
                       lambda elems: F.when(
                           (F.size(elems) == 2)
                           & (F.try_variant_get(F.get(elems, F.lit(1)), "$", "string") == marker),
                           F.get(elems, F.lit(0))))[0]


def document_elements(doc: Column, shapes: str = "all") -> Column:
    """The record candidates of one document by envelope shape, as array<variant>.

    Shapes in order: an array; an object with a ``rows`` array; an object with exactly
    one array-valued key; any other object as a single record. ``shapes='rows'`` accepts
    only the first two.
    """
    as_arr = _as_array(doc)
    rows = F.try_variant_get(doc, "$.rows", _ARRAY)
    obj = _as_object(doc)
    list_entries = F.filter(F.map_entries(obj), lambda e: _as_array(e["value"]).isNotNull())
    single_list = F.when(F.size(list_entries) == 1,
                         _as_array(F.element_at(list_entries, 1)["value"]))
    out = F.when(as_arr.isNotNull(), as_arr).when(rows.isNotNull(), rows)
    if shapes == "all":
        out = out.when(single_list.isNotNull(), single_list).when(obj.isNotNull(), F.array(doc))
    return out


def _objects_only(arr: Column) -> Column:
    return F.filter(arr, lambda e: _as_object(e).isNotNull())


def document_rejection(body: Column, doc: Column, elements: Column) -> Column:
    """Why a document gave no records, or NULL when it gave some."""
    return (F.when(strip_ws(F.coalesce(body, F.lit(""))) == "", F.lit("empty file"))
             .when(doc.isNull(), F.lit("not exactly one valid JSON value"))
             .when(elements.isNull(), F.lit("top-level value is not an array or object"))
             .when(F.size(_objects_only(elements)) == 0, F.lit("no object records")))


def read_json_documents(files: DataFrame, shapes: str = "all") -> tuple[DataFrame, DataFrame]:
    """Each body as one JSON document -> (records, rejects).

    records: file_path, rec_pos, record. rejects: file_path, reason.
    """
    doc = parse_single(F.col("body"))
    staged = files.select("file_path", F.col("body"), doc.alias("_doc"))
    staged = staged.select("file_path", "body", "_doc",
                           document_elements(F.col("_doc"), shapes).alias("_elems"))
    records = (staged.select("file_path", F.posexplode(_objects_only(F.col("_elems")))
                             .alias("rec_pos", "_v"))
                     .select("file_path", F.col("rec_pos").cast("long"),
                             record_map(F.col("_v")).alias("record")))
    rejects = (staged.select("file_path", document_rejection(F.col("body"), F.col("_doc"),
                                                             F.col("_elems")).alias("reason"))
                     .where(F.col("reason").isNotNull()))
    return records, rejects


def _lines(body: Column) -> Column:
    """Lines split on line feeds, a trailing carriage return removed."""
    return F.transform(F.split(body, "\n"), lambda l: F.regexp_replace(l, "\r$", ""))


def _line_records(v: Column, line_no: Column) -> Column:
    """Records of one parsed JSON line as array<struct<line_no, pos, record>>."""
    arr = _as_array(v)
    one = F.array(F.struct(line_no.alias("line_no"), F.lit(0).cast("long").alias("pos"),
                           record_map(v).alias("record")))
    many = F.filter(
        F.transform(arr, lambda e, i: F.struct(line_no.alias("line_no"),
                                               i.cast("long").alias("pos"),
                                               record_map(e).alias("record"))),
        lambda s: s["record"].isNotNull())
    empty = F.array().cast("array<struct<line_no:bigint,pos:bigint,record:map<string,string>>>")
    return (F.when(_as_object(v).isNotNull(), one)
             .when(arr.isNotNull(), many)
             .otherwise(empty))


def _line_reject(line: Column, v: Column, line_no: Column) -> Column:
    blank = strip_ws(line) == ""
    reason = (F.when(blank, F.lit(None))
               .when(v.isNull(), F.lit("not exactly one valid JSON value"))
               .when(_as_object(v).isNull() & _as_array(v).isNull(), F.lit("scalar JSON value")))
    return F.struct(line_no.alias("line_no"), reason.alias("reason"))


def parsed_lines(body: Column) -> Column:
    """array<struct<text, value>>: each line and its single JSON value (or NULL).

    Selected as its own column so every line is parsed exactly once."""
    return F.transform(_lines(body), lambda l: F.struct(l.alias("text"),
                                                        parse_single(l).alias("value")))


def jsonl_records_column(parsed: Column) -> Column:
    """All records of parsed JSON lines, in line then element order."""
    per_line = F.transform(parsed, lambda p, i: _line_records(p["value"], (i + 1).cast("long")))
    return F.flatten(per_line)


def jsonl_rejects_column(parsed: Column) -> Column:
    return F.transform(parsed, lambda p, i: _line_reject(p["text"], p["value"],
                                                         (i + 1).cast("long")))


def read_jsonl(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """JSON-lines bodies -> (records: file_path, line_no, pos, record;
    rejects: file_path, line_no, reason)."""
    staged = files.select("file_path", parsed_lines(F.col("body")).alias("_lines"))
    records = (staged.select("file_path", F.explode(jsonl_records_column(F.col("_lines"))).alias("r"))
                     .select("file_path", "r.line_no", "r.pos", "r.record"))
    rejects = (staged.select("file_path", F.explode(jsonl_rejects_column(F.col("_lines"))).alias("r"))
                     .where(F.col("r.reason").isNotNull())
                     .select("file_path", "r.line_no", "r.reason"))
    return records, rejects


def read_json_auto(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Either kind per body: one JSON value follows the document shapes, any other
    non-blank body follows the JSON-lines rules. -> (records: file_path, rec_pos, record;
    rejects: file_path, line_no (NULL for a whole file), reason)."""
    doc = parse_single(F.col("body"))
    blank = strip_ws(F.coalesce(F.col("body"), F.lit(""))) == ""
    staged = files.select("file_path", "body", doc.alias("_doc"), blank.alias("_blank"))
    staged = staged.withColumn("_lines", F.when(~F.col("_blank") & F.col("_doc").isNull(),
                                                parsed_lines(F.col("body"))))
    elems = document_elements(F.col("_doc"))
    doc_records = F.transform(_objects_only(elems), lambda e: record_map(e))
    line_records = F.transform(jsonl_records_column(F.col("_lines")), lambda s: s["record"])
    all_records = (F.when(F.col("_blank"), F.array().cast("array<map<string,string>>"))
                    .when(F.col("_doc").isNotNull(),
                          F.coalesce(doc_records, F.array().cast("array<map<string,string>>")))
                    .otherwise(line_records))
    records = (staged.select("file_path", F.posexplode(all_records).alias("rec_pos", "record"))
                     .select("file_path", F.col("rec_pos").cast("long"), "record"))
    file_reason = (F.when(F.col("_blank"), F.lit("empty file"))
                    .when(F.col("_doc").isNotNull() & elems.isNull(),
                          F.lit("top-level value is not an array or object"))
                    .when(F.col("_doc").isNotNull() & (F.size(_objects_only(elems)) == 0),
                          F.lit("no object records")))
    file_rejects = (staged.where(file_reason.isNotNull())
                          .select("file_path", F.lit(None).cast("long").alias("line_no"),
                                  file_reason.alias("reason")))
    line_rejects = (staged.where(~F.col("_blank") & F.col("_doc").isNull())
                          .select("file_path", F.explode(jsonl_rejects_column(F.col("_lines")))
                                  .alias("r"))
                          .where(F.col("r.reason").isNotNull())
                          .select("file_path", "r.line_no", "r.reason"))
    return records, file_rejects.unionByName(line_rejects)


def read_jsonl_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of JSON-lines files of any size, as maps in the column ``record``.

    Only line feeds end a line, so Spark can split a file anywhere and read the pieces in parallel,
    and no character inside a value divides a record. An array line gives each of its objects.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    parsed = lines.select(parse_single(F.col("value")).alias("_v"))
    return parsed.select(F.explode(_line_records(F.col("_v"), F.lit(0).cast("long"))).alias("_r")).select("_r.record")


def jsonl_archive_rejects(spark: SparkSession, path: str) -> DataFrame:
    """(file_path, line_no, reason) for each line that is neither blank nor a JSON object or array.

    No task sees a whole file, so lines are first numbered within their split. The number of lines
    in each split then tells how many come before it.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"), "value", parse_single(F.col("value")).alias("_v"))
    # Written once, so that counts and places come from the same division of the files.
    placed = cut_lineage(lines.select("file_path", "split", "place",
                                      _line_reject(F.col("value"), F.col("_v"), F.lit(0))["reason"].alias("reason")))
    earlier = Window.partitionBy("file_path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = placed.groupBy("file_path", "split").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")) \
        .select("file_path", "split", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return placed.where("reason IS NOT NULL").join(splits, ["file_path", "split"]).select(
        "file_path", (F.col("before") + F.col("place") - F.col("first") + 1).alias("line_no"), "reason")


def read_record_files(spark: SparkSession, path: str) -> DataFrame:
    """Files under ``path`` as rows (file_path, body), one row per file.

    Whole-document JSON cannot be split, so these readers scale with the number of
    files; each file is read by one task.
    """
    return (spark.read.option("wholetext", "true").option("recursiveFileLookup", "true")
                 .text(path)
                 .select(F.col("_metadata.file_path").alias("file_path"),
                         F.col("value").alias("body")))
