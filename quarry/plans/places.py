"""Place-catalog jobs: flattening documents, grid indexing, cell lookups, matching,
similar places and catalog maintenance.

Inputs are the raw tables ``poi_docs`` (catalog documents), ``unmatched_docs``
(places from another source), ``poi_updates`` (upsert batches) and
``match_patches`` (status patches).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import grid
from quarry.operators import places as ops
from quarry.operators import poi_updates as upd
from quarry.operators import text_lines
from quarry.session import Workspace
from quarry.sources.tables import (copy_table, current_table, input_state, overwrite_rows, read_table, replace_table,
                                   write_json_lines)

# Type-code prefixes of the type lookup job.
TYPE_PREFIXES = ["05", "0601", "141201"]
# Level of the cells that the cell lookups use.
LOOKUP_LEVEL = 16
# Tables of updated places by language: 0 is Chinese, 1 English.
PLACE_STORES = {0: "pois_upserted", 1: "pois_upserted_english"}
# Columns of a stored match row.
MATCH_SCHEMA = "unmatched_id string, rank int, poi_id string, score double"


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.flatten_poi_documents(read_table(spark, data_dir, "poi_docs"))


def unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.flatten_unmatched_documents(read_table(spark, data_dir, "unmatched_docs"))


def flatten_poi_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed catalog table, range-partitioned and sorted by grid code for range pruning."""
    ws = Workspace.for_inputs(spark, data_dir)
    flat = catalog(spark, data_dir).repartitionByRange("geo_num")
    return replace_table(ws, flat, "pois", sort_within=["geo_num"])


def import_unmatched_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located unmatched places with their level-18 cell code, stored as a table."""
    ws = Workspace.for_inputs(spark, data_dir)
    return replace_table(ws, unmatched(spark, data_dir), "unmatched_pois")


def index_catalog_pois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalog place's recomputed level-18 cell beside its stored one."""
    return ops.index_pois(catalog(spark, data_dir), grid.MATCH_LEVEL)


def pois_in_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog places inside the level-16 cells that hold unmatched places."""
    cells = ops.query_cells(unmatched(spark, data_dir), LOOKUP_LEVEL)
    return ops.pois_in_cells(catalog(spark, data_dir), cells, LOOKUP_LEVEL).select("cell", "id")


def pois_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places in the unmatched places' cells whose main type code has a listed prefix."""
    cells = ops.query_cells(unmatched(spark, data_dir), LOOKUP_LEVEL)
    rows = ops.pois_in_cells(catalog(spark, data_dir), cells, LOOKUP_LEVEL)
    return ops.filter_type_prefixes(rows, TYPE_PREFIXES).select("cell", "id", "typecode")


def pois_by_update_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places in the unmatched places' cells whose id has an accepted update."""
    cells = ops.query_cells(unmatched(spark, data_dir), LOOKUP_LEVEL)
    rows = ops.pois_in_cells(catalog(spark, data_dir), cells, LOOKUP_LEVEL).select("cell", "id")
    validated = upd.validate_updates(read_table(spark, data_dir, "poi_updates"))
    ids = validated.filter(F.col("status") == "accepted").select("id")
    return ops.filter_ids(rows, ids).select("cell", "id")


def neighbour_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (unmatched place, catalog place) pair in the same 3 by 3 block of level-18 cells."""
    return ops.neighbour_candidates(unmatched(spark, data_dir), catalog(spark, data_dir))


def _matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.match_pois(unmatched(spark, data_dir), catalog(spark, data_dir), threshold=0.6, k=5)


def match_pois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best five nearby catalog places above 0.6 per unmatched place, stored as the match table."""
    ws = Workspace.for_inputs(spark, data_dir)
    return replace_table(ws, _matches(spark, data_dir), "poi_matches")


def refresh_poi_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refills the match table, keeping its columns, and stores each unmatched place's new match state."""
    ws = Workspace.for_inputs(spark, data_dir)
    if not spark.catalog.tableExists(ws.table("poi_matches")):
        replace_table(ws, spark.createDataFrame([], MATCH_SCHEMA), "poi_matches")
    matches = overwrite_rows(ws, _matches(spark, data_dir), "poi_matches")
    documents = read_table(spark, data_dir, "unmatched_docs").select(F.col("_id.oid").alias("id"))
    return replace_table(ws, ops.match_state(documents, matches), "unmatched_match_state")


def merge_duplicate_pois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalog place's group of copies; a catalog with one place per group is stored."""
    ws = Workspace.for_inputs(spark, data_dir)
    pois = catalog(spark, data_dir)
    groups = replace_table(ws, ops.duplicate_groups(pois), "poi_duplicate_groups")
    kept = groups.filter(F.col("id") == F.col("group_id")).select("id")
    replace_table(ws, pois.join(kept, "id", "left_semi"), "pois_merged")
    return groups


def lookup_stored_pois(spark: SparkSession, data_dir: str, lang: int = 0, active_only: bool = True,
                       with_extra: bool = True) -> DataFrame:
    """Places of the updated store of one language in the cells that hold unmatched places."""
    ws = Workspace.for_inputs(spark, data_dir)
    store = current_table(ws, PLACE_STORES[lang], input_state(spark, data_dir, "poi_updates"))
    if store is None:  # the updates feed the Chinese store; the English one is empty until something fills it
        store = upsert_pois(spark, data_dir)
        store = store if lang == 0 else store.limit(0)
    cells = ops.query_cells(unmatched(spark, data_dir), LOOKUP_LEVEL)
    return ops.stored_places_in_cells(store, cells, LOOKUP_LEVEL, active_only, with_extra)


def export_match_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place matches as JSON lines, read back under their schema."""
    ws = Workspace.for_inputs(spark, data_dir)
    path = ws.fresh_path("exports", "poi_matches_json")
    write_json_lines(_matches(spark, data_dir), path)
    return spark.read.schema(MATCH_SCHEMA).json(path)


def similar_pois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 20 most similar places per catalog place, stored as the similar-places table."""
    ws = Workspace.for_inputs(spark, data_dir)
    return replace_table(ws, ops.similar_pois(catalog(spark, data_dir), k=20), "similar_pois")


def similar_pois_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """As similar_pois, comparing only places of the same two-character major type."""
    ws = Workspace.for_inputs(spark, data_dir)
    found = ops.similar_pois(catalog(spark, data_dir), k=20, group="typecode_major")
    return replace_table(ws, found, "similar_pois_by_category")


def name_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code-point length of every catalog place name, through a registered SQL function."""
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION name_length(s STRING) RETURNS INT RETURN char_length(s)")
    docs = read_table(spark, data_dir, "poi_docs", ["_id", "name"])
    docs.createOrReplaceTempView("poi_names")
    return spark.sql("SELECT _id AS id, name_length(name) AS name_length FROM poi_names")


def _document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog documents exported as JSON text lines."""
    docs = read_table(spark, data_dir, "poi_docs")
    return docs.select(F.to_json(F.struct(*docs.columns)).alias("line"))


def extract_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinate text of each exported document line, cut out by fixed offsets."""
    return text_lines.extract_after_marker(_document_lines(spark, data_dir), "coordinates", 14, "]")


def count_marker_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the place type text that follows the ``type`` marker in exported lines."""
    return text_lines.count_marker_values(_document_lines(spark, data_dir), "type", 7, '"')


def validate_poi_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject every place update record; per-batch counts and ids stored as a report."""
    ws = Workspace.for_inputs(spark, data_dir)
    validated = replace_table(ws, upd.validate_updates(read_table(spark, data_dir, "poi_updates")),
                              "poi_updates_validated")
    replace_table(ws, upd.batch_report(validated), "poi_update_report")
    return validated.select("seq", "batch_id", "id", "status", "reason", "floor", "soft_delete")


def upsert_pois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every accepted update, batch by arrival order, to an empty place table.

    The attribute log and the snapshot are written to new folders on each run,
    so the snapshot being read is never overwritten.
    """
    ws, state = Workspace.for_inputs(spark, data_dir), input_state(spark, data_dir, "poi_updates")
    validated = upd.validate_updates(read_table(spark, data_dir, "poi_updates"))
    accepted = validated.filter(F.col("status") == "accepted")
    empty = spark.createDataFrame([], upd.ATTRIBUTE_LOG_SCHEMA)
    log = replace_table(ws, upd.apply_updates(empty, accepted), "poi_attribute_log")
    return replace_table(ws, upd.place_snapshot(log), PLACE_STORES[0], inputs=state)


def copy_poi_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the upserted place table, map columns intact, into a new table."""
    ws = Workspace.for_inputs(spark, data_dir)
    upsert_pois(spark, data_dir)
    return copy_table(ws, "pois_upserted", "pois_upserted_copy")


def patch_match_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply match-status patches by id; a report says which patches matched a document."""
    ws = Workspace.for_inputs(spark, data_dir)
    docs = read_table(spark, data_dir, "unmatched_docs").select(
        F.col("_id.oid").alias("id"), "match_status", "scan_time", "match_time")
    patched, report = upd.patch_documents(docs, read_table(spark, data_dir, "match_patches"))
    replace_table(ws, report, "match_patch_report")
    return patched


def backfill_match_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unmatched places with missing match status and times set to 0."""
    docs = read_table(spark, data_dir, "unmatched_docs").select(
        F.col("_id.oid").alias("id"), *[c for c in ("match_status", "scan_time", "match_time")])
    return upd.backfill_state(docs)


# DuckDB statements stating the same results over the raw tables as views.
FLATTEN_POI_DOCS_SQL = """
SELECT _id AS id, name, geo_num, type, typecode[1] AS typecode, substr(typecode[1], 1, 2) AS typecode_major,
       location.coordinates[2] AS lat, location.coordinates[1] AS lng, address, tel[1] AS tel
FROM poi_docs"""

NAME_LENGTHS_SQL = "SELECT _id AS id, CAST(length(name) AS INTEGER) AS name_length FROM poi_docs"

BACKFILL_MATCH_STATE_SQL = """
SELECT _id.oid AS id, coalesce(match_status, 0) AS match_status, coalesce(scan_time, 0) AS scan_time,
       coalesce(match_time, 0) AS match_time
FROM unmatched_docs"""

PATCH_MATCH_STATE_SQL = """
WITH latest AS (
  SELECT doc_id,
         arg_max(match_status, patch_id) FILTER (WHERE match_status IS NOT NULL) AS p_status,
         arg_max(scan_time, patch_id) FILTER (WHERE scan_time IS NOT NULL) AS p_scan,
         arg_max(match_time, patch_id) FILTER (WHERE match_time IS NOT NULL) AS p_match
  FROM match_patches GROUP BY doc_id)
SELECT d._id.oid AS id, coalesce(l.p_status, d.match_status) AS match_status,
       coalesce(l.p_scan, d.scan_time) AS scan_time, coalesce(l.p_match, d.match_time) AS match_time
FROM unmatched_docs d LEFT JOIN latest l ON l.doc_id = d._id.oid"""

VALIDATE_POI_UPDATES_SQL = """
WITH u AS (
  SELECT seq, batch_id, body, json_valid(body) AND json_type(body) = 'OBJECT' AS is_object FROM poi_updates),
f AS (
  SELECT seq, batch_id, is_object,
         CASE WHEN is_object THEN body->>'$.geo_num' END AS geo_num,
         CASE WHEN is_object THEN body->>'$.geo_level' END AS geo_level,
         CASE WHEN is_object THEN body->>'$.flag' END AS flag,
         CASE WHEN is_object THEN body->>'$.typecode' END AS typecode,
         CASE WHEN is_object THEN body->>'$.id' END AS id,
         CASE WHEN is_object THEN body->>'$.poi_index' END AS poi_index,
         CASE WHEN is_object THEN body->>'$.floor' END AS floor
  FROM u),
r AS (
  SELECT *,
    CASE
      WHEN NOT is_object THEN 'json'
      WHEN geo_num IS NULL OR geo_level IS NULL OR flag IS NULL OR typecode IS NULL OR id IS NULL OR poi_index IS NULL
        THEN 'missing'
      WHEN NOT (regexp_full_match(geo_num, '-?[0-9]+') AND TRY_CAST(geo_num AS BIGINT) IS NOT NULL)
        OR NOT (regexp_full_match(geo_level, '-?[0-9]+') AND TRY_CAST(geo_level AS BIGINT) BETWEEN 1 AND 31)
        OR NOT (regexp_full_match(poi_index, '-?[0-9]+') AND TRY_CAST(poi_index AS BIGINT) BETWEEN -32768 AND 32767)
        OR (floor IS NOT NULL AND NOT (regexp_full_match(floor, '-?[0-9]+')
                                        AND TRY_CAST(floor AS BIGINT) BETWEEN -2147483648 AND 2147483647))
        THEN 'number'
    END AS reason
  FROM f)
SELECT seq, batch_id, id, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason,
       coalesce(TRY_CAST(floor AS INTEGER), 1) AS floor, reason IS NULL AND flag <> '0' AS soft_delete
FROM r"""
