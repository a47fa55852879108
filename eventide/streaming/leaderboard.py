"""Every game's board of highest scores, kept current while scores and players both stream in.

A score counts if its player existed at that time. Both feeds can be late, so a player record may
accept or reject scores that came before it. Two states follow each other:

* by group of players, their histories and scores: it reports each score that starts or stops counting. A
  call for every single player would cost more than the work itself;
* by game, the counting scores and the board: a new score is compared with the board alone, and only
  a score that leaves the board makes the game's scores be read again.

Every change of a board is one record of an update topic keyed by game. The highest update of a
game is its current board, so the topic is also the table of boards. Spark's file sink lists the files
of finished batches only, which makes restarts safe.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from eventide.plans import gaming
from eventide.session import new_work_dir
from eventide.sources.tables import read_table
from eventide.streaming.jobs import LOG_SCHEMA, read_stream, table_glob
from eventide.streaming.outbox import state_on_disk

PLAYER_GROUPS = 512
SCORE = "game_id BIGINT, score DOUBLE, at BIGINT, partition INT, offset BIGINT, player_id BIGINT, counts BOOLEAN"
SCORE_COLUMNS = ["game_id", "score", "at", "partition", "offset", "player_id", "counts"]
HISTORY = "player_id BIGINT, at BIGINT, partition INT, offset BIGINT, present BOOLEAN"
HISTORY_COLUMNS = ["player_id", "at", "partition", "offset"]
PLACE = "STRUCT<place: INT, score: DOUBLE, player_id: BIGINT, partition: INT, offset: BIGINT>"
BOARD = f"game_id BIGINT, update BIGINT, board ARRAY<{PLACE}>"


class ScoresOfPlayers(StatefulProcessor):
    """Reports the scores of a group of players that start or stop counting."""

    def init(self, handle) -> None:
        self.history = handle.getListState("history", HISTORY)
        self.scores = handle.getListState("scores", SCORE)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        input_rows = pd.concat(list(rows))
        is_score = input_rows["present"].isna()
        players = input_rows[~is_score]
        before = {tuple(h) for h in self.history.get()}
        changed = set(zip(*(players[c].tolist() for c in HISTORY_COLUMNS), players["present"].astype(bool).tolist())) - before
        histories: dict[int, tuple[list, list]] = {}
        for player, at, _, _, present in sorted(before | changed):
            times, presence = histories.setdefault(player, ([], []))
            times.append(at)
            presence.append(present)

        def counts(player, at) -> bool:
            times, presence = histories.get(player, ((), ()))
            i = bisect_right(times, at)
            return i > 0 and presence[i - 1]

        out = []
        if changed:
            self.history.appendList(list(changed))
            since: dict[int, int] = {}
            for player, at, *_ in changed:
                since[player] = min(at, since.get(player, at))
            known = {tuple(s[:6]): s[6] for s in self.scores.get() if s[5] in since and s[2] >= since[s[5]]}
            out = [(*s, not counted) for s, counted in known.items() if counts(s[5], s[2]) != counted]
        new = input_rows[is_score]
        out += [(*s, counts(s[5], s[2])) for s in zip(*(new[c].tolist() for c in SCORE_COLUMNS[:6]))]
        if out:
            self.scores.appendList(out)
            yield pd.DataFrame(out, columns=SCORE_COLUMNS)

    def close(self) -> None:
        pass


class BoardOfGame(StatefulProcessor):
    """Keeps the k highest distinct scores of a game; equal scores belong to the first record."""

    def __init__(self, k: int) -> None:
        self.k = k

    def init(self, handle) -> None:
        self.scores = handle.getListState("scores", SCORE)
        self.current = handle.getValueState("board", f"update BIGINT, board ARRAY<STRUCT<{SCORE.replace(' ', ': ').replace(',: ', ', ')}>>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        new = list(pd.concat(list(rows))[SCORE_COLUMNS].itertuples(index=False, name=None))
        self.scores.appendList(new)
        update, board = self.current.get() if self.current.exists() else (0, [])
        board = [tuple(b) for b in board]
        held = {b[:6] for b in board}
        if any(not s[6] and s[:6] in held for s in new):  # a score left the board, so an older one may take its place
            new, kept = self.scores.get(), []
        else:
            kept = board
        latest = {tuple(s[:6]): s[6] for s in new}  # later reports about a score replace earlier ones
        first: dict[float, tuple] = {}
        for s in [*kept, *(s for s, counted in latest.items() if counted)]:
            s = (*s[:6], True)
            if s[1] not in first or s[2:5] < first[s[1]][2:5]:
                first[s[1]] = s
        after = [first[score] for score in sorted(first, reverse=True)[:self.k]]
        if after != board:
            self.current.update((update + 1, after))
            places = [{"place": i, "score": s[1], "player_id": s[5], "partition": s[3], "offset": s[4]} for i, s in enumerate(after, 1)]
            yield pd.DataFrame({"game_id": [key[0]], "update": [update + 1], "board": [places]})

    def close(self) -> None:
        pass


def board_updates(score_stream: DataFrame, player_stream: DataFrame, games: DataFrame, k: int = 3) -> DataFrame:
    """A record for each change of a game's board: ``game_id, update, board``, updates numbered from 1."""
    scores = gaming.accepted_scores(score_stream, with_copies=True).join(games.select(F.col("id").alias("game_id")), "game_id", "left_semi")
    players = gaming.player_changelog(player_stream, with_copies=True).select(
        F.lit(0).cast("bigint").alias("game_id"), F.lit(0.0).alias("score"), "timestamp", "partition", "offset", "player_id", "present")
    both = scores.withColumn("present", F.lit(None).cast("boolean")).unionByName(players)  # no null numbers: pandas would turn them into floats
    both = both.where("player_id IS NOT NULL").withColumn("at", F.unix_micros("timestamp")).drop("timestamp")
    both = both.withColumn("player_group", F.pmod(F.xxhash64("player_id"), F.lit(PLAYER_GROUPS)))
    counting = both.groupBy("player_group").transformWithStateInPandas(ScoresOfPlayers(), SCORE, "append", "None")
    return counting.groupBy("game_id").transformWithStateInPandas(BoardOfGame(k), BOARD, "append", "None")


def start_leaderboard(spark: SparkSession, score_source: str, player_source: str, games: DataFrame, out: str, k: int = 3,
                      available_now: bool = True, files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the boards under ``out`` current, or resume where the last run stopped."""
    sources = [read_stream(spark, path, LOG_SCHEMA, files_per_trigger) for path in (score_source, player_source)]
    w = (board_updates(*sources, games, k).writeStream.queryName("leaderboard").format("parquet")
         .option("path", f"{out}/boards").option("checkpointLocation", f"{out}/checkpoints/boards"))
    with state_on_disk(spark):
        return (w.trigger(availableNow=True) if available_now else w).start()


def current_boards(spark: SparkSession, out: str) -> DataFrame:
    """The table of boards: one row per game and place."""
    updates = spark.read.schema(BOARD).parquet(f"{out}/boards")
    latest = updates.groupBy("game_id").agg(F.max_by("board", "update").alias("board"))
    return latest.select("game_id", F.inline("board")).select("game_id", "place", "score", "player_id", "partition", "offset")


def leaderboard_stream_boards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream all landed scores and players, then read the boards."""
    out = new_work_dir(spark, "leaderboard")
    sources = [table_glob(tables_dir, name) for name in ("score_log", "player_log")]
    start_leaderboard(spark, *sources, read_table(spark, tables_dir, "games"), out).awaitTermination()
    return current_boards(spark, out)


LEADERBOARD_STREAM_BOARDS_SQL = f"""
WITH changes AS ({gaming.LEADERBOARD_CHANGELOG_SQL}),
s AS (SELECT DISTINCT partition, "offset", "timestamp" FROM score_log WHERE topic = 'score-events'),
last AS (SELECT game_id, arg_max((c.partition, c."offset"), ("timestamp", c.partition, c."offset")) AS r
         FROM changes c JOIN s ON s.partition = c.partition AND s."offset" = c."offset" GROUP BY 1),
board AS (SELECT c.* FROM changes c JOIN last ON c.game_id = last.game_id AND (c.partition, c."offset") = r),
firsts AS (SELECT game_id, score, arg_min((c.partition, c."offset"), ("timestamp", c.partition, c."offset")) AS f
           FROM changes c JOIN s ON s.partition = c.partition AND s."offset" = c."offset" GROUP BY 1, 2)
SELECT game_id, place, score, player_id, f[1] AS partition, f[2] AS "offset" FROM board JOIN firsts USING (game_id, score)
"""
