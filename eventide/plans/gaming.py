"""Game leaderboard jobs over the score and player changelogs.

Scores (``score-events``) carry no key and no time of their own: the record
timestamp is the event time and (timestamp, partition, offset) the order.
Players arrive as a keyed changelog (``players``) whose null values delete a
player. A score is enriched with the player version current at its time and
the game from the catalogue, then ranked.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from eventide.functions.numbers import plain_double_text
from eventide.functions.text import is_blank, trim_control
from eventide.operators.sequences import count_window
from eventide.operators import scans
from eventide.operators.joins import asof_join, versions_from_changelog
from eventide.session import materialize, new_work_dir
from eventide.sources.logs import RECORD_ORDER, decode, is_json_object, key_number, records, text_of
from eventide.sources.tables import read_table
from eventide.sources.topics import write_topic

SCORE_SCHEMA = "playerId BIGINT, productId BIGINT, score DOUBLE"
PLAYER_SCHEMA = "id BIGINT, name STRING"
BOARD_SCHEMA = "partition INT, offset BIGINT, game_id BIGINT, place INT, score DOUBLE, player_id BIGINT"


# ---------------------------------------------------------------- inputs

def decoded_scores(score_log: DataFrame, with_copies: bool = False) -> DataFrame:
    """Distinct score records that are JSON objects, with typed fields.

    ``with_copies`` leaves records that landed twice to the caller.
    """
    df = score_log.filter(F.col("topic") == "score-events") if with_copies else records(score_log, "score-events", ["timestamp", "value"])
    return (decode(df, SCORE_SCHEMA)
            .select("partition", "offset", "timestamp",
                    F.col("v.playerId").alias("player_id"), F.col("v.productId").alias("game_id"),
                    F.col("v.score").alias("score")))


def accepted_scores(score_log: DataFrame, with_copies: bool = False) -> DataFrame:
    """Score records with a player, a game and a non-null score."""
    return decoded_scores(score_log, with_copies).filter(
        F.col("player_id").isNotNull() & F.col("game_id").isNotNull() & F.col("score").isNotNull())


def player_changelog(player_log: DataFrame, with_copies: bool = False) -> DataFrame:
    """Player records keyed by id; ``present`` is false for tombstones.

    Records whose non-null value is not JSON are ignored.
    """
    df = player_log.filter(F.col("topic") == "players") if with_copies else records(player_log, "players", ["timestamp", "key", "value"])
    text = text_of("value")
    return (df.withColumn("_t", text)
              .filter(F.col("value").isNull() | is_json_object(F.col("_t")))
              .select(key_number("key").alias("player_id"), "timestamp", "partition", "offset",
                      F.col("value").isNotNull().alias("present"),
                      F.from_json("_t", PLAYER_SCHEMA)["name"].alias("name"))
              .filter(F.col("player_id").isNotNull()))


def player_versions(player_log: DataFrame, numbered: bool = True) -> DataFrame:
    """Validity interval of every player name version."""
    return versions_from_changelog(player_changelog(player_log), "player_id", RECORD_ORDER,
                                   "timestamp", "present", ["name"], numbered=numbered)


def enriched_scores(score_log: DataFrame, player_log: DataFrame, games: DataFrame,
                    bucket_seconds: int = 86400) -> DataFrame:
    """Each accepted score with the player name current at its time and the game name.

    Scores without a current player version (none yet, or deleted) or without
    a catalogue game are dropped.
    """
    scores = accepted_scores(score_log)
    versions = player_versions(player_log, numbered=False).withColumnRenamed("player_id", "_pid") \
        .withColumnRenamed("name", "player_name")
    joined = asof_join(scores, versions, "player_id", "timestamp", ["player_name"],
                       bucket_seconds=bucket_seconds, version_key="_pid")
    g = games.select(F.col("id").alias("_gid"), F.col("name").alias("game_name"))
    return (joined.join(g, joined["game_id"] == g["_gid"], "inner")
                  .select("partition", "offset", F.col("timestamp").alias("event_time"), "player_id",
                          "player_name", "game_id", "game_name", "score"))


# ---------------------------------------------------------------- boards

def top_k_distinct(enriched: DataFrame, k: int = 3) -> DataFrame:
    """Per game the k highest distinct scores; a tie belongs to its first record.

    The first record per (game, score) is a partial aggregation (map-side
    combined), and the per-game ``row_number() <= k`` filter is planned as a
    window group limit, so only k rows per game and task reach the final sort.
    """
    first = (enriched.groupBy("game_id", "game_name", "score")
             .agg(F.min(F.struct("event_time", "partition", "offset", "player_id", "player_name"))
                  .alias("f")))
    w = Window.partitionBy("game_id").orderBy(F.col("score").desc())
    return (first.withColumn("place", F.row_number().over(w).cast("int"))
                 .filter(F.col("place") <= k)
                 .select("game_id", "place", "score", F.col("f.player_id").alias("player_id"),
                         F.col("f.player_name").alias("player_name"), "game_name"))


def leaderboard_top3(score_log: DataFrame, player_log: DataFrame, games: DataFrame,
                     k: int = 3) -> DataFrame:
    """Per game, the k highest distinct scores with player and game names."""
    return top_k_distinct(enriched_scores(score_log, player_log, games), k)


def _advance_board(board: list, score: float, player_id: int, k: int) -> list:
    """Board after one score: the k highest distinct scores, a tie staying with its first holder."""
    if any(s == score for s, _ in board):
        return board
    return sorted([*board, (score, player_id)], key=lambda e: -e[0])[:k]


def leaderboard_changelog(score_log: DataFrame, player_log: DataFrame, games: DataFrame,
                          k: int = 3, bucket: str = "hour", blocks: int | None = None) -> DataFrame:
    """The board of a game after every accepted score, one row per held place.

    A distributed prefix scan: each (game, hour) bucket's own top-k is
    computed with a partial aggregation, the top-k at the start of every
    bucket is folded from those small per-bucket boards, and each bucket then
    replays its scores from its starting board in a sorted pandas pass over
    partitions hashed by (game, bucket), so a busy game is spread over many
    tasks by its hours. With ``blocks``, the buckets are equal-sized ranges
    of each game's scores instead of hours.
    """
    e = (enriched_scores(score_log, player_log, games)
         .select("game_id", "event_time", "partition", "offset", "score", "player_id"))
    if blocks:
        e = scans.with_range_blocks(e, ["game_id"], ["event_time", "partition", "offset"], blocks, out="bucket")
    else:
        e = materialize(e.withColumn("bucket", F.date_trunc(bucket, "event_time")))
    first = (e.groupBy("game_id", "bucket", "score")
              .agg(F.min(F.struct("event_time", "partition", "offset", "player_id")).alias("f")))
    w = Window.partitionBy("game_id", "bucket").orderBy(F.col("score").desc())
    per_bucket = (first.withColumn("r", F.row_number().over(w)).filter(F.col("r") <= k)
                  .select("game_id", "bucket", "score", F.col("f.player_id").alias("player_id")))

    def starts(pdf: pd.DataFrame) -> pd.DataFrame:
        # Fold the small per-bucket boards in bucket order; each bucket starts
        # from the board left by all earlier buckets.
        rows = sorted(zip(pdf["bucket"], -pdf["score"], pdf["player_id"]))
        out_b, out_s, out_p, board, i = [], [], [], [], 0
        while i < len(rows):
            b = rows[i][0]
            out_b.append(b)
            out_s.append([sc for sc, _ in board])
            out_p.append([pl for _, pl in board])
            while i < len(rows) and rows[i][0] == b:
                board = _advance_board(board, -rows[i][1], rows[i][2], k)
                i += 1
        return pd.DataFrame({"game_id": pdf["game_id"].iloc[0], "bucket": out_b,
                             "start_scores": out_s, "start_players": out_p})

    start_boards = per_bucket.groupBy("game_id").applyInPandas(
        starts, f"game_id BIGINT, bucket {e.schema['bucket'].dataType.simpleString()}, "
                "start_scores ARRAY<DOUBLE>, start_players ARRAY<BIGINT>")

    def replay(batches):
        # Rows arrive sorted by (game, bucket, record order); a new
        # (game, bucket) starts again from its carried-in board.
        cur, board = None, []
        for pdf in batches:
            out = []
            for r in pdf.itertuples(index=False):
                if (r.game_id, r.bucket) != cur:
                    cur = (r.game_id, r.bucket)
                    ss = [] if r.start_scores is None else list(r.start_scores)
                    pp = [] if r.start_players is None else list(r.start_players)
                    board = list(zip(ss, pp))
                board = _advance_board(board, r.score, r.player_id, k)
                for place, (sc, pl) in enumerate(board, start=1):
                    out.append((r.partition, r.offset, r.game_id, place, sc, pl))
            yield pd.DataFrame(out, columns=["partition", "offset", "game_id", "place", "score", "player_id"])

    rows = e.join(start_boards, ["game_id", "bucket"], "left")
    return (rows.repartition("game_id", "bucket")
                .sortWithinPartitions("game_id", "bucket", "event_time", "partition", "offset")
                .mapInPandas(replay, BOARD_SCHEMA))


def player_standings(score_log: DataFrame, player_log: DataFrame, games: DataFrame, width: float = 100.0) -> DataFrame:
    """Every player's best score and place in each game; equal scores share a place.

    Players are first counted by game and score. The running count over these is a
    bucketed scan in steps of ``width`` points, so a game with very many players is
    ranked by many tasks.
    """
    e = enriched_scores(score_log, player_log, games)
    best = (e.groupBy("game_id", "player_id").agg(F.max(F.struct("score", (-F.unix_micros("event_time")).alias("earlier")))
                                                  .alias("b")).select("game_id", "player_id", F.col("b.score").alias("best_score"),
                                                                      F.timestamp_micros(-F.col("b.earlier")).alias("reached_at")))
    counts = best.groupBy("game_id", "best_score").agg(F.count(F.lit(1)).alias("n")).withColumn("below", -F.col("best_score"))
    places = scans.running_sum(counts, ["game_id"], ["below"], F.floor(F.col("below") / width), "n", "reached")
    places = places.select("game_id", "best_score", (F.col("reached") - F.col("n") + 1).alias("place"))
    players = counts.groupBy("game_id").agg(F.sum("n").alias("players"))
    return best.join(places, ["game_id", "best_score"]).join(players, "game_id").select(
        "game_id", "player_id", "best_score", "reached_at", "place", "players")


def top_scores_ranked(score_log: DataFrame, n: int = 10) -> DataFrame:
    """The n highest score events overall, null scores counted as zero."""
    s = (decoded_scores(score_log)
         .filter(F.col("player_id").isNotNull() & F.col("game_id").isNotNull())
         .withColumn("score", F.coalesce("score", F.lit(0.0))))
    order = [F.col("score").desc(), F.col("timestamp"), F.col("partition"), F.col("offset")]
    top = s.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("place"),
                      "partition", "offset", "player_id", "game_id", "score")


def score_chunks_per_player(score_log: DataFrame, n: int = 3, bucket: str = "hour",
                            blocks: int | None = None) -> DataFrame:
    """Sum and mean of every n consecutive scores per player (last chunk may be short).

    Positions come from a bucketed scan, so the player with the most scores
    is numbered by many tasks, one per hour of its scores; with ``blocks``,
    one per equal-sized range of rows.
    """
    s = decoded_scores(score_log).filter(F.col("player_id").isNotNull() & F.col("score").isNotNull())
    b = F.date_trunc(bucket, "timestamp")
    if blocks:
        s, b = scans.with_range_blocks(s, ["player_id"], RECORD_ORDER, blocks), F.col("_block")
    return count_window(s, ["player_id"], RECORD_ORDER, n, b,
                        [F.count(F.lit(1)).cast("int").alias("rows"), F.sum("score").alias("score_sum"),
                         F.avg("score").alias("score_mean")])


def rekeyed_scores(score_log: DataFrame, partitions: int = 10, bucket: str = "hour") -> DataFrame:
    """The score feed as records of a topic keyed by player: its log columns, and where each record came from.

    Equal keys share a partition. New offsets number each partition's records from 0 in record
    order; the numbering is a bucketed scan, so one player's scores are numbered by many tasks.
    """
    log = records(score_log, "score-events", ["timestamp", "value"])
    player = decode(log, SCORE_SCHEMA).select(*RECORD_ORDER, "value", F.col("v.playerId").cast("string").alias("record_key"))
    keyed = player.filter(F.col("record_key").isNotNull()).withColumn("new_partition", F.pmod(F.xxhash64("record_key"), F.lit(partitions)).cast("int"))
    numbered = scans.sequence_number(keyed, ["new_partition"], RECORD_ORDER, F.date_trunc(bucket, "timestamp"), out="new_offset")
    return numbered.withColumn("new_offset", F.col("new_offset") - 1)


def write_scores_by_player(score_log: DataFrame, path: str, topic: str = "scores-by-player", partitions: int = 10) -> None:
    """Land the re-keyed scores as a topic, values unchanged."""
    r = rekeyed_scores(score_log, partitions)
    write_topic(r.select(F.lit(topic).alias("topic"), F.col("new_partition").alias("partition"), F.col("new_offset").alias("offset"), "timestamp",
                         F.col("record_key").cast("binary").alias("key"), "value"), path)


def scores_keyed_by_player(score_log: DataFrame) -> DataFrame:
    """Where each score record goes in the topic keyed by player."""
    return rekeyed_scores(score_log).select("partition", "offset", "record_key", "new_partition", "new_offset")


def game_daily_activity(score_log: DataFrame, games: DataFrame) -> DataFrame:
    """Per game and UTC day: scores, distinct players, best and mean score."""
    s = accepted_scores(score_log)
    g = games.select(F.col("id").alias("game_id"), F.col("name").alias("game_name"))
    return (s.join(g, "game_id", "inner")
             .groupBy("game_id", F.to_date("timestamp").alias("day"), "game_name")
             .agg(F.count(F.lit(1)).alias("scores"), F.countDistinct("player_id").alias("players"),
                  F.max("score").alias("best_score"), F.avg("score").alias("mean_score"))
             .select("game_id", "day", "game_name", "scores", "players", "best_score", "mean_score"))


def distinct_players_per_game_approx(score_log: DataFrame) -> DataFrame:
    """Distinct players per game and day.

    Players are made distinct per game and day first, which spreads a busy game over all
    tasks, and then counted; the result is exact at every size.
    """
    s = accepted_scores(score_log).select("game_id", F.to_date("timestamp").alias("day"), "player_id").distinct()
    return s.groupBy("game_id", "day").agg(F.count("player_id").cast("double").alias("players_estimate"))


# ---------------------------------------------------------------- scalar families

def json_functions(score_log: DataFrame) -> DataFrame:
    """JSON test, single-field reads and a null-keeping re-encoding of scores."""
    df = records(score_log, None, ["value"]).withColumn("_t", text_of("value"))
    df = df.withColumn("is_json", is_json_object(F.col("_t")))
    v = F.from_json(F.col("_t"), SCORE_SCHEMA, {"allowNonNumericNumbers": "false"})
    df = df.withColumn("v", F.when(F.col("is_json"), v))
    num = lambda c: F.coalesce(c.cast("string"), F.lit("null"))
    encoded = F.concat(F.lit('{"playerId":'), num(F.col("v.playerId")),
                       F.lit(',"productId":'), num(F.col("v.productId")),
                       F.lit(',"score":'), F.coalesce(plain_double_text(F.col("v.score")), F.lit("null")),
                       F.lit("}"))
    return df.select("partition", "offset", "is_json",
                     F.when(F.col("is_json"), F.array_contains(F.json_object_keys("_t"), "productId"))
                      .otherwise(F.lit(False)).alias("has_product"),
                     F.col("v.playerId").alias("player_id"), F.col("v.score").alias("score"),
                     F.when(F.col("is_json"), encoded).alias("encoded"))


def string_functions(player_log: DataFrame) -> DataFrame:
    """Greeting, initial, trimmed length and digit test per player name version."""
    df = decode(records(player_log, None, ["value"]), PLAYER_SCHEMA).filter(F.col("v.name").isNotNull())
    trimmed = trim_control(F.col("v.name"))
    blank = is_blank(F.col("v.name"))
    return df.select(
        "partition", "offset",
        F.when(blank, F.lit("Hello unknown!")).otherwise(F.concat(F.lit("Hello "), trimmed, F.lit("!")))
         .alias("greeting"),
        F.when(blank, None).otherwise(F.substring(trimmed, 1, 1)).alias("initial"),
        F.length(trimmed).cast("int").alias("name_length"),
        trimmed.rlike("[0-9]").alias("has_digit"))


# ---------------------------------------------------------------- tables and sinks

def current_players(player_log: DataFrame) -> DataFrame:
    """Latest record per player id; tombstones delete (removed after the pick)."""
    c = player_changelog(player_log)
    last = c.groupBy("player_id").agg(F.max(F.struct(*RECORD_ORDER, "present", "name")).alias("l"))
    return (last.filter(F.col("l.present"))
                .select("player_id", F.col("l.name").alias("name"), F.col("l.timestamp").alias("updated_at")))


AVRO_PLAYER_SCHEMA = ('{"type":"record","name":"Player","namespace":"eventide",'
                      '"fields":[{"name":"id","type":"long"},'
                      '{"name":"name","type":["null","string"],"default":null}]}')
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def write_players_avro(players: DataFrame, path: str) -> None:
    """Write (id, name) rows as Avro container files with a declared schema."""
    (players.select("id", "name").write.format(AVRO_FORMAT)
     .option("avroSchema", AVRO_PLAYER_SCHEMA).mode("errorifexists").save(path))


def read_players_avro(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format(AVRO_FORMAT).option("avroSchema", AVRO_PLAYER_SCHEMA).load(path)


def player_snapshot(player_log: DataFrame) -> DataFrame:
    """Current players as (id, name), name kept byte for byte."""
    return current_players(player_log).select(F.col("player_id").alias("id"), "name")


def land_scores(score_log: DataFrame) -> DataFrame:
    """Decoded score records with event date, ready to land partitioned by date."""
    return (decoded_scores(score_log)
            .select("partition", "offset", F.col("timestamp").alias("event_time"),
                    F.to_date("timestamp").alias("event_date"), "game_id", "player_id", "score"))


def write_landed_scores(scores: DataFrame, path: str) -> None:
    """Append landed scores partitioned by event date, sorted by game within each file.

    Only records not yet in the table (by partition and offset) are appended,
    so a rerun over the same input, or after a stop, adds no duplicates and
    never rewrites or removes files already landed.
    """
    spark = scores.sparkSession
    try:
        landed = spark.read.parquet(path).select("partition", "offset")
        scores = scores.join(landed, ["partition", "offset"], "left_anti")
    except AnalysisException:
        pass  # nothing landed yet
    (scores.repartition("event_date").sortWithinPartitions("game_id")
     .write.mode("append").partitionBy("event_date").parquet(path))


# ---------------------------------------------------------------- jobs on a folder of tables

def _logs(spark, d, *names):
    return [read_table(spark, d, n) for n in names]


def enriched_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enriched_scores(*_logs(spark, tables_dir, "score_log", "player_log", "games"))


def leaderboard_top3_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leaderboard_top3(*_logs(spark, tables_dir, "score_log", "player_log", "games"))


def leaderboard_changelog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leaderboard_changelog(*_logs(spark, tables_dir, "score_log", "player_log", "games"))


def player_versions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return player_versions(read_table(spark, tables_dir, "player_log"))


def top_scores_ranked_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_scores_ranked(read_table(spark, tables_dir, "score_log"))


def score_chunks_per_player_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score_chunks_per_player(read_table(spark, tables_dir, "score_log"))


def player_standings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return player_standings(*_logs(spark, tables_dir, "score_log", "player_log", "games"))


def scores_keyed_by_player_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scores_keyed_by_player(read_table(spark, tables_dir, "score_log"))


def game_daily_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return game_daily_activity(*_logs(spark, tables_dir, "score_log", "games"))


def distinct_players_per_game_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_players_per_game_approx(read_table(spark, tables_dir, "score_log"))


def json_functions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return json_functions(read_table(spark, tables_dir, "score_log"))


def string_functions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return string_functions(read_table(spark, tables_dir, "player_log"))


def current_players_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current player table computed in one batch (the streaming upsert keeps the same table)."""
    return current_players(read_table(spark, tables_dir, "player_log"))


def avro_player_roundtrip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the player snapshot as Avro under the shared folder and read it back."""
    path = new_work_dir(spark, "players-avro")
    write_players_avro(player_snapshot(read_table(spark, tables_dir, "player_log")), path)
    return read_players_avro(spark, path)


def land_scores_partitioned_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land scores partitioned by date (twice, to show reruns add nothing) and read back."""
    path = new_work_dir(spark, "landed-scores")
    scores = land_scores(read_table(spark, tables_dir, "score_log"))
    write_landed_scores(scores, path)
    write_landed_scores(scores, path)
    back = spark.read.parquet(path)
    return back.select("partition", "offset", "event_time", "event_date", "game_id", "player_id", "score")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_SCORES_SQL = """
s0 AS (SELECT DISTINCT ON (topic, partition, "offset") partition, "offset", "timestamp",
              try(decode(value)) AS t FROM score_log),
s1 AS (SELECT partition, "offset", "timestamp", t FROM s0
       WHERE CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END),
sc AS (SELECT partition, "offset", "timestamp",
        CASE WHEN json_type(t, '$.playerId') IN ('BIGINT','UBIGINT')
             THEN CAST(json_extract(t, '$.playerId') AS BIGINT) END AS player_id,
        CASE WHEN json_type(t, '$.productId') IN ('BIGINT','UBIGINT')
             THEN CAST(json_extract(t, '$.productId') AS BIGINT) END AS game_id,
        CASE WHEN json_type(t, '$.score') IN ('BIGINT','UBIGINT','DOUBLE')
             THEN CAST(json_extract(t, '$.score') AS DOUBLE) END AS score
       FROM s1),
acc AS (SELECT * FROM sc WHERE player_id IS NOT NULL AND game_id IS NOT NULL AND score IS NOT NULL),
p0 AS (SELECT DISTINCT ON (topic, partition, "offset") partition, "offset", "timestamp", key, value,
              try(decode(value)) AS t FROM player_log),
pv AS (SELECT TRY_CAST(decode(key) AS BIGINT) AS pid, "timestamp" AS ts, partition, "offset",
              value IS NOT NULL AS present, json_extract_string(t, '$.name') AS name
       FROM p0 WHERE value IS NULL OR (CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END)),
ver AS (SELECT pid, name, present, ts AS valid_from,
               lead(ts) OVER (PARTITION BY pid ORDER BY ts, partition, "offset") AS valid_to
        FROM pv WHERE pid IS NOT NULL),
enr AS (SELECT a.partition, a."offset", a."timestamp" AS event_time, a.player_id, v.name AS player_name,
               a.game_id, g.name AS game_name, a.score
        FROM acc a JOIN ver v ON v.pid = a.player_id AND v.present AND v.valid_from <= a."timestamp"
             AND (v.valid_to IS NULL OR a."timestamp" < v.valid_to)
        JOIN games g ON g.id = a.game_id)
"""

ENRICHED_SCORES_SQL = "WITH " + _SCORES_SQL + "SELECT * FROM enr"

LEADERBOARD_TOP3_SQL = "WITH " + _SCORES_SQL + """,
firsts AS (SELECT *, row_number() OVER (PARTITION BY game_id, score
                                        ORDER BY event_time, partition, "offset") AS rn FROM enr),
ranked AS (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY score DESC) AS place
           FROM firsts WHERE rn = 1)
SELECT game_id, CAST(place AS INTEGER) AS place, score, player_id, player_name, game_name
FROM ranked WHERE place <= 3
"""

PLAYER_VERSIONS_SQL = "WITH " + _SCORES_SQL + """,
verx AS (SELECT pid, name, present, ts AS valid_from, partition, "offset",
                lead(ts) OVER (PARTITION BY pid ORDER BY ts, partition, "offset") AS valid_to
         FROM pv WHERE pid IS NOT NULL)
SELECT pid AS player_id,
       CAST(row_number() OVER (PARTITION BY pid ORDER BY valid_from, partition, "offset") AS INTEGER) AS version,
       name, valid_from, valid_to
FROM verx WHERE present
"""

TOP_SCORES_RANKED_SQL = "WITH " + _SCORES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY coalesce(score, 0.0) DESC, "timestamp", partition, "offset") AS INTEGER) AS place,
       partition, "offset", player_id, game_id, coalesce(score, 0.0) AS score
FROM sc WHERE player_id IS NOT NULL AND game_id IS NOT NULL
ORDER BY place LIMIT 10
"""

SCORE_CHUNKS_PER_PLAYER_SQL = "WITH " + _SCORES_SQL + """,
n AS (SELECT player_id, score,
             row_number() OVER (PARTITION BY player_id ORDER BY "timestamp", partition, "offset") AS seq
      FROM sc WHERE player_id IS NOT NULL AND score IS NOT NULL)
SELECT player_id, CAST((seq - 1) // 3 + 1 AS BIGINT) AS chunk, CAST(count(*) AS INTEGER) AS rows,
       sum(score) AS score_sum, avg(score) AS score_mean
FROM n GROUP BY 1, 2
"""

GAME_DAILY_ACTIVITY_SQL = "WITH " + _SCORES_SQL + """
SELECT a.game_id, CAST(timezone('UTC', a."timestamp") AS DATE) AS day, g.name AS game_name,
       count(*) AS scores, count(DISTINCT a.player_id) AS players,
       max(a.score) AS best_score, avg(a.score) AS mean_score
FROM acc a JOIN games g ON g.id = a.game_id GROUP BY 1, 2, 3
"""

PLAYER_STANDINGS_SQL = "WITH " + _SCORES_SQL + """,
b AS (SELECT game_id, player_id, max(score) AS best FROM enr GROUP BY 1, 2)
SELECT b.game_id, b.player_id, best AS best_score,
       (SELECT min(event_time) FROM enr e WHERE e.game_id = b.game_id AND e.player_id = b.player_id AND e.score = b.best) AS reached_at,
       rank() OVER (PARTITION BY b.game_id ORDER BY best DESC) AS place, count(*) OVER (PARTITION BY b.game_id) AS players
FROM b
"""
LEADERBOARD_CHANGELOG_SQL = "WITH " + _SCORES_SQL + """,
e AS (SELECT game_id, event_time, partition, "offset", score, player_id FROM enr),
pairs AS (SELECT a.partition AS tp, a."offset" AS toff, a.game_id, b.score, b.player_id,
                 b.event_time, b.partition AS bp, b."offset" AS bo
          FROM e a JOIN e b ON a.game_id = b.game_id
           AND (b.event_time, b.partition, b."offset") <= (a.event_time, a.partition, a."offset")),
firsts AS (SELECT *, row_number() OVER (PARTITION BY tp, toff, score ORDER BY event_time, bp, bo) AS rn
           FROM pairs),
ranked AS (SELECT *, row_number() OVER (PARTITION BY tp, toff ORDER BY score DESC) AS place
           FROM firsts WHERE rn = 1)
SELECT tp AS partition, toff AS "offset", game_id, CAST(place AS INTEGER) AS place, score, player_id
FROM ranked WHERE place <= 3
"""

_CURRENT_PLAYERS_SQL = "WITH " + _SCORES_SQL + """,
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pid ORDER BY ts DESC, partition DESC,
                                                    "offset" DESC) AS rn
                       FROM pv WHERE pid IS NOT NULL) WHERE rn = 1 AND present)
"""

CURRENT_PLAYERS_SQL = _CURRENT_PLAYERS_SQL + "SELECT pid AS player_id, name, ts AS updated_at FROM cur"

AVRO_PLAYER_ROUNDTRIP_SQL = _CURRENT_PLAYERS_SQL + "SELECT pid AS id, name FROM cur"

LAND_SCORES_PARTITIONED_SQL = "WITH " + _SCORES_SQL + """
SELECT partition, "offset", "timestamp" AS event_time, CAST(timezone('UTC', "timestamp") AS DATE) AS event_date,
       game_id, player_id, score
FROM sc
"""

STRING_FUNCTIONS_SQL = """
WITH p AS (SELECT DISTINCT ON (topic, partition, "offset") partition, "offset", try(decode(value)) AS t FROM player_log),
n AS (SELECT partition, "offset", json_extract_string(t, '$.name') AS name FROM p
      WHERE CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END),
m AS (SELECT *, regexp_replace(name, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS tr,
             regexp_full_match(name, '[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]*') AS blank
      FROM n WHERE name IS NOT NULL)
SELECT partition, "offset", CASE WHEN blank THEN 'Hello unknown!' ELSE 'Hello ' || tr || '!' END AS greeting,
       CASE WHEN blank THEN NULL ELSE substring(tr, 1, 1) END AS initial, CAST(length(tr) AS INTEGER) AS name_length,
       regexp_matches(tr, '[0-9]') AS has_digit
FROM m
"""

DISTINCT_PLAYERS_PER_GAME_APPROX_SQL = "WITH " + _SCORES_SQL + """
SELECT game_id, CAST(timezone('UTC', "timestamp") AS DATE) AS day,
       CAST(count(DISTINCT player_id) AS DOUBLE) AS players_estimate
FROM acc GROUP BY 1, 2
"""

JSON_FUNCTIONS_SQL = """
WITH s AS (SELECT DISTINCT ON (topic, partition, "offset") partition, "offset", try(decode(value)) AS t FROM score_log),
j AS (SELECT *, coalesce(CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END, false) AS is_json FROM s),
v AS (SELECT *,
        CASE WHEN is_json AND json_type(t, '$.playerId') IN ('BIGINT', 'UBIGINT')
             THEN CAST(json_extract(t, '$.playerId') AS BIGINT) END AS player_id,
        CASE WHEN is_json AND json_type(t, '$.productId') IN ('BIGINT', 'UBIGINT')
             THEN CAST(json_extract(t, '$.productId') AS BIGINT) END AS product_id,
        CASE WHEN is_json AND json_type(t, '$.score') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN CAST(json_extract(t, '$.score') AS DOUBLE) END AS score
      FROM j)
SELECT partition, "offset", is_json, CASE WHEN is_json THEN json_exists(t, '$.productId') ELSE false END AS has_product,
       player_id, score,
       CASE WHEN is_json THEN '{"playerId":' || coalesce(CAST(player_id AS VARCHAR), 'null') || ',"productId":'
            || coalesce(CAST(product_id AS VARCHAR), 'null') || ',"score":' || coalesce(CAST(score AS VARCHAR), 'null')
            || '}' END AS encoded
FROM v
"""
