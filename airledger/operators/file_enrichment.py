"""Enrichment of readings files kept whole in storage, from files to files.

Every file in scope gets one outcome.  Those that can be read, and whose folder date has an
estimate, are written again with the estimate on every line, as ``<object_key>_enriched``
below the target, and their lines are kept as a table.  The original files are not touched.

Layout below the target folder:

- ``answers/``: what the estimate service said, one run folder per job that asked;
- ``files/<object_key>_enriched``: the enriched files;
- ``lines/``: their lines, and before them one row numbered 0 per file that the job opened, with its header;
- ``outcomes/``: one row per stored object.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions import keys as K
from airledger.operators.enrich import ENRICHED_SUFFIX
from airledger.operators.estimates import city_estimates, estimate_table
from airledger.operators.export import safe_key
from airledger.operators.joins import stored_side
from airledger.operators.stored_files import ROWS_AT_ONCE, body_state, csv_rows
from airledger.schemas import ENRICHED_DATASETS
from airledger.sources.estimates import Service, request_estimates
from airledger.sources.storage import file_system

ESTIMATE_COLUMN = "tourist_estimation"
LINES = "object_key string, row_number bigint, cells array<string>, tourist_estimation bigint, readable boolean"


def file_scope(files: DataFrame) -> DataFrame:
    """Each key with its ``folder_date`` and, where its name alone rules it out, the ``outcome``."""
    key = F.col("object_key")
    wanted = key.rlike("^(" + "|".join(ENRICHED_DATASETS) + ")/") & ~key.endswith("/")
    scoped = K.with_key_fields(files.select("object_key"), folder_date="folder_date", segments="segments")
    outcome = (
        F.when(~wanted, "out_of_scope")
        .when(key.endswith(ENRICHED_SUFFIX), "already_enriched")
        .when(F.col("segments") < 3, "invalid_key")
        .when(F.col("folder_date").isNull(), "invalid_date")
    )
    return scoped.select("object_key", "folder_date", outcome.alias("outcome"))


def uniform_rows(body: bytes) -> tuple[list[str], bool]:
    """The header of a CSV body, and whether no row has more cells than it."""
    import csv

    try:
        rows = csv_rows(body)
        header = next(rows, [])
        return header, bool(header) and all(len(row) <= len(header) for row in rows)
    except (csv.Error, UnicodeDecodeError):
        return [], False


def write_enriched(files: DataFrame, target: str) -> DataFrame:
    """Writes each file (``object_key``, ``body``, ``tourist_estimation``) with the estimate as its last column.

    Returns its lines with ``row_number`` from 1 and the cells of the other columns, short lines
    filled up with empty text, and before them a line 0 with the header, which says whether the file
    was ``readable``.  A file that is not is left out, whatever is wrong with it.  Files get their name
    when they are complete, so a repeated task replaces them whole.
    """
    root = target.rstrip("/")

    def write(batches):
        import csv
        import io
        import uuid

        import pyarrow as pa

        fs, base = file_system(root)
        kinds = [pa.string(), pa.int64(), pa.list_(pa.string()), pa.int64(), pa.bool_()]
        names = ["object_key", "row_number", "cells", "tourist_estimation", "readable"]

        def table(key, first, rows, estimate, readable):
            n = len(rows)
            columns = [[key] * n, range(first, first + n), rows, [estimate] * n, [readable] * n]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)

        for batch in batches:
            for key, body, estimate in zip(*(batch.column(c) for c in ("object_key", "body", "tourist_estimation"))):
                key, body, estimate = key.as_py(), body.as_py(), estimate.as_py()
                header, good = uniform_rows(body)
                good = good and safe_key(key)
                kept = [i for i, name in enumerate(header) if name != ESTIMATE_COLUMN]
                yield table(key, 0, [[header[i] for i in kept]], estimate, good)
                if not good:
                    continue
                final = f"{base}/{key}{ENRICHED_SUFFIX}"
                parent = final.rsplit("/", 1)[0]
                fs.create_dir(parent, recursive=True)
                unfinished = f"{parent}/.{uuid.uuid4().hex}.tmp"
                rows = csv_rows(body)
                next(rows)
                with fs.open_output_stream(unfinished) as out:
                    done, cells = 0, [[header[i] for i in kept]]
                    last = ESTIMATE_COLUMN
                    while cells:
                        text = io.StringIO(newline="")
                        csv.writer(text, lineterminator="\n").writerows([*row, last] for row in cells)
                        out.write(text.getvalue().encode("utf-8"))
                        if last != ESTIMATE_COLUMN:
                            yield table(key, done + 1, cells, estimate, True)
                            done += len(cells)
                        last, cells = estimate, []
                        for row in rows:
                            row += [""] * (len(header) - len(row))
                            cells.append([row[i] for i in kept])
                            if len(cells) == ROWS_AT_ONCE:
                                break
                fs.move(unfinished, final)

    return files.select("object_key", "body", "tourist_estimation").mapInArrow(write, LINES)


def enrich_files(files: DataFrame, service: Service, city: str, target: str) -> None:
    """Enrich all stored files in scope with ``city``'s estimate for their folder date.

    Each distinct folder date not asked for by an earlier run is asked for once, and the answer is
    kept.  Bodies are read in one pass, only for files that have an estimate.  A rerun writes the
    same files, lines and outcomes over the earlier ones.
    """
    spark = files.sparkSession
    scope = stored_side(file_scope(files), "file-scope")
    dates = scope.where("outcome IS NULL").select(F.col("folder_date").alias("date"))
    answers = request_estimates(spark, dates, service, f"{target}/answers")
    lookup = stored_side(city_estimates(estimate_table(answers), city), "city-estimates")
    known = K.with_key_fields(files, folder_date="folder_date").join(lookup, "folder_date")
    chosen = known.join(scope.where("outcome IS NULL").select("object_key"), "object_key", "left_semi")
    readable = chosen.where(body_state().isNull())
    write_enriched(readable, f"{target}/files").write.mode("overwrite").parquet(f"{target}/lines")
    opened = spark.read.schema(LINES).parquet(f"{target}/lines").where("row_number = 0").select("object_key", "readable")
    with_estimate = scope.join(lookup, "folder_date", "left").join(opened, "object_key", "left")
    outcome = (
        F.when(F.col("outcome").isNotNull(), F.col("outcome"))
        .when(F.col("tourist_estimation").isNull(), "no_estimate")
        .when(F.coalesce("readable", F.lit(False)), "enriched")
        .otherwise("unreadable")
    )
    outcomes = with_estimate.select("object_key", "folder_date", outcome.alias("outcome"))
    outcomes.write.mode("overwrite").parquet(f"{target}/outcomes")


def enriched_file_lines(spark, target: str) -> DataFrame:
    """Lines of all enriched files: ``object_key``, ``row_number``, ``cells`` and ``tourist_estimation``."""
    lines = spark.read.schema(LINES).parquet(f"{target}/lines")
    return lines.where("row_number > 0").select("object_key", "row_number", "cells", "tourist_estimation")


def published_lines(spark, target: str) -> DataFrame:
    """Enriched lines beside the ``header`` of their file and its ``location`` folder."""
    lines = spark.read.schema(LINES).parquet(f"{target}/lines")
    headers = lines.where("row_number = 0 AND readable").select("object_key", F.col("cells").alias("header"))
    named = enriched_file_lines(spark, target).join(headers, "object_key")
    return named.withColumn("location", K.location_of("object_key"))
