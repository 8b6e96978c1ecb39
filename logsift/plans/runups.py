"""What leads up to errors: the ordered sequences of messages that often come before each kind of error.

The lines between an error and the one before it in the same file are its run-up. Sequences are grown one
message at a time: a sequence can only be frequent if it is so without its last message. For every run-up
and sequence only the place is kept at which the sequence is first complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from logsift.functions import logline as L
from logsift.operators.chunks import DEFAULT_CHUNK_LINES, earlier_chunks, with_chunk
from logsift.operators.dedupe import once_per_line
from logsift.operators.parse import parsed_fields, well_formed_timed
from logsift.session import stored
from logsift.sources import tables

RUN = ("file_id", "run")


def run_up_lines(log_lines: DataFrame, chunk_size: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """(file_id, run, at, template, is_error, error): every well-formed line up to its file's last error.

    `run` is the number of the file's errors before the line, `at` the line's place in the file, `template` a hash
    of the message with its numbers masked, and `error` that of the error which ends the run.
    """
    parsed = parsed_fields(log_lines, "file_id", "line_no", with_message=True).where(well_formed_timed())
    parsed = parsed.withColumn("template", F.xxhash64(L.template("message"))).withColumn("is_error", F.col("level") == "ERROR")
    # Copies of a line are in one chunk, so they are dropped where the chunk is put in order.
    lines = once_per_line(with_chunk(parsed, chunk_size), ["file_id", "chunk", "line_no", "template", "is_error"])
    chunk, errors = W.partitionBy("file_id", "chunk"), F.count_if("is_error")
    onward, back = chunk.orderBy("line_no", "line_id"), chunk.orderBy(F.desc("line_no"), F.desc("line_id"))
    end = F.last(F.when(F.col("is_error"), F.col("template")), True)
    lines = lines.select(
        "file_id",
        "chunk",
        F.coalesce(errors.over(onward.rowsBetween(W.unboundedPreceding, -1)), F.lit(0)).alias("run"),
        F.row_number().over(onward).cast("long").alias("at"),
        "template",
        "is_error",
        end.over(back.rowsBetween(W.unboundedPreceding, 0)).alias("error"),
    )
    lines = stored(lines, "run-ups")
    first_end = F.min(F.when(F.col("error").isNotNull(), F.struct("at", "error")))["error"]
    per_chunk = lines.groupBy("file_id", "chunk").agg(errors.alias("n"), F.max("at").alias("size"), first_end.alias("end"))
    before = earlier_chunks(per_chunk, {"runs": F.sum("n"), "places": F.sum("size")})
    later = W.partitionBy("file_id").orderBy(F.desc("chunk")).rowsBetween(W.unboundedPreceding, -1)
    after = per_chunk.select("file_id", "chunk", F.last("end", True).over(later).alias("later_end"))
    # Stored, so that Spark knows how small it is and does not move the lines to join it.
    around = stored(before.join(after, ["file_id", "chunk"]), "run-up-chunks")
    placed = lines.join(around, ["file_id", "chunk"]).select(
        "file_id",
        (F.col("run") + F.coalesce("runs", F.lit(0))).alias("run"),
        (F.col("at") + F.coalesce("places", F.lit(0))).alias("at"),
        "template",
        "is_error",
        F.coalesce("error", "later_end").alias("error"),
    )
    return placed.where("error IS NOT NULL")


def frequent_sequences(runs: DataFrame, least: int = 10, share: float = 0.05) -> DataFrame:
    """(error, steps, errors, share) from the lines of `run_up_lines`, with hashes for error and steps.

    A sequence is held by a run-up whose lines have its templates in that order, with any others between. It is
    returned if `least` run-ups of the error's template and that `share` of them hold it.
    """
    totals = runs.where("is_error").groupBy("error").agg(F.count(F.lit(1)).alias("total"))
    totals = stored(totals.where(F.col("total") >= least), "error-totals")
    # Places are kept in a struct: Spark then sorts, and can spill, where a hash map would fill the memory.
    lines = runs.where("NOT is_error").select(*RUN, F.struct("at").alias("at"), "template", "error").join(totals.select("error"), "error")

    def often(held: DataFrame) -> DataFrame:
        counted = held.groupBy("error", "steps").agg(F.count(F.lit(1)).alias("errors")).join(totals, "error")
        counted = counted.withColumn("share", F.col("errors") / F.col("total")).drop("total")
        return stored(counted.where((F.col("errors") >= least) & (F.col("share") >= share)), "sequences")

    # One row for each run-up and sequence that it holds, with the earliest place where the sequence is complete.
    held = stored(lines.groupBy(*RUN, "error", F.array("template").alias("steps")).agg(F.min("at").alias("at")), "held")
    found = [often(held)]
    single = found[0].select("error", F.get("steps", 0).alias("template"))
    lines = lines.join(single, ["error", "template"]).select(*RUN, F.col("at").alias("next_at"), "template")
    while not found[-1].isEmpty():
        longer = held.join(found[-1].select("error", "steps"), ["error", "steps"]).join(lines, list(RUN)).where("next_at > at")
        steps = F.concat("steps", F.array("template"))
        held = stored(longer.groupBy(*RUN, "error", steps.alias("steps")).agg(F.min("next_at").alias("at")), "held")
        found.append(often(held))
    all_found = found[0]
    for more in found[1:]:
        all_found = all_found.unionByName(more)
    return all_found


def error_message_sequences(log_lines: DataFrame, least: int = 10, share: float = 0.05, chunk_size: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """(error, steps, errors, share): the message templates that often lead up to an error, steps one a line.

    Lines with a message and a valid time count, each line_id once. Template texts are looked up at the end,
    for the sequences found, so that growing them moves numbers only.
    """
    found = stored(frequent_sequences(run_up_lines(log_lines, chunk_size), least, share).withColumn("id", F.xxhash64("error", "steps")), "found-sequences")
    parts = found.select("id", F.posexplode(F.concat(F.array("error"), "steps")).alias("place", "template"))
    text = L.template("message")
    messages = parsed_fields(log_lines, with_message=True).where(well_formed_timed()).select(text.alias("text"), F.xxhash64(text).alias("template"))
    names = messages.join(parts.select("template").distinct(), "template", "left_semi").distinct()
    ordered = parts.join(names, "template").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("place", "text"))).alias("parts"))
    texts = F.transform("parts", lambda p: p["text"])
    joined = found.join(ordered, "id")
    return joined.select(F.get(texts, 0).alias("error"), F.array_join(F.slice(texts, F.lit(2), F.size(texts)), "\n").alias("steps"), "errors", "share")


def run_error_message_sequences(spark: SparkSession, root: str) -> DataFrame:
    return error_message_sequences(tables.log_lines(spark, root))
