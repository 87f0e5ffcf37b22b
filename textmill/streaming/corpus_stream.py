"""Incremental corpus jobs over article files as they land.

One Structured Streaming query reads newly landed line files and, in
``foreachBatch``, keeps these tables current under a state folder:

* ``lines``: the clean line table keyed by ``(file_path, line_offset)``;
  only lines not stored by an earlier batch are new, so a re-delivered file
  or a replayed batch adds nothing; the lookup reads only the hash buckets of
  the batch's own files;
* ``totals``: running noun and class-token counts;
* ``doc_terms`` and ``df``: document-term pairs and the document frequency
  of every term whose count changed;
* ``tfidf``: real-division TF-IDF rows whose ``tf`` or ``df`` changed;
* ``daily`` and ``day_terms``: term occurrences per day of modification,
  from files that arrived on time; ``late_files`` lists the others;
* ``first_days`` and ``files``: the first arrival day of each term and the
  files arriving each day.

All state is partitioned by micro-batch (see :mod:`textmill.streaming.state`)
and the stream's own checkpoint records progress, so a restart resumes
without loss or double counting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType, TimestampType

from textmill.operators import tagging as G
from textmill.operators import terms as T
from textmill.session import checkpointed, splittable, stored
from textmill.sources.corpus import corpus_lines
from textmill.streaming.state import BUCKET, BatchTable

# Hash buckets of the line and document-term state tables.
STATE_BUCKETS = 64
# Batches between snapshots of the keyed state tables.
SNAPSHOT_EVERY = 10
# Bytes of a file that are dealt out together, so that a huge file spreads over many tasks.
STRETCH = 1 << 22
# A batch that adds at least one pair to every so many stored ones changes most scores, so all are written anew.
FEW_STORED = 10
# A file modified more than this long before it arrived is late.
LATE_AFTER = "INTERVAL 24 HOURS"

LINE_INPUT = StructType([
    StructField("file_path", StringType()), StructField("file_name", StringType()),
    StructField("line_offset", LongType()), StructField("line", StringType()),
    StructField("modified_at", TimestampType()), StructField("arrived_at", TimestampType()),
])


def _s(name: str, kind=StringType()) -> StructField:
    return StructField(name, kind)


def utc_day(column: str):
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(column) / 86400).cast("int"))


def stretch() -> Column:
    """The number of a line's stretch of its file."""
    return F.floor(F.col("line_offset") / STRETCH)


def is_late() -> Column:
    """Whether a line's file arrived too late for the daily table."""
    return F.col("modified_at").isNull() | (F.col("modified_at") < F.col("arrived_at") - F.expr(LATE_AFTER))


class CorpusState:
    """The state tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        root = root.rstrip("/")
        long_ = LongType()

        def table(name, fields, keys, bucket_by=None, snapshots=False):
            return BatchTable(spark, f"{root}/{name}", StructType(fields), keys, bucket_by,
                              SNAPSHOT_EVERY if snapshots else None)

        self.lines = table("lines", [_s("doc_id"), _s("file_path"), _s("line_offset", long_), _s("line"),
                                     _s("arrived_at", TimestampType()), _s("modified_at", TimestampType())],
                           ["file_path", "line_offset"], ("file_path", STATE_BUCKETS))
        self.totals = table("totals", [_s("n_nouns", long_), _s("n_tokens", long_)], [], snapshots=True)
        self.doc_terms = table("doc_terms", [_s("doc_id"), _s("term")], ["doc_id", "term"], ("doc_id", STATE_BUCKETS))
        self.df = table("df", [_s("term"), _s("df", long_)], ["term"], snapshots=True)
        self.tfidf = table("tfidf", [_s("doc_id"), _s("term"), _s("tf", long_), _s("df", long_),
                                     _s("score", DoubleType())], ["doc_id", "term"], snapshots=True)
        self.day_terms = table("day_terms", [_s("day", DateType()), _s("term"), _s("doc_id")],
                               ["day", "term", "doc_id"], ("doc_id", STATE_BUCKETS))
        self.daily = table("daily", [_s("day", DateType()), _s("term"), _s("n", long_), _s("n_docs", long_)],
                           ["day", "term"], snapshots=True)
        self.late_files = table("late_files", [_s("file_path"), _s("arrived_at", TimestampType()),
                                               _s("modified_at", TimestampType())], ["file_path"])
        self.first_days = table("first_days", [_s("term"), _s("day", DateType())], ["term", "day"])
        self.files = table("files", [_s("file_path"), _s("day", DateType())], ["file_path", "day"])


class CorpusBatchUpdater:
    """Applies one micro-batch of raw lines to the state tables."""

    def __init__(self, state: CorpusState, tag_lexicon: DataFrame | None = None,
                 tag_suffixes: DataFrame | None = None):
        self.state = state
        self.tagger = G.LexiconTagger(tag_lexicon, tag_suffixes) if tag_lexicon is not None else None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        s = self.state
        key, dealt = ["file_path", "line_offset"], [BUCKET, "stretch"]
        # Dealt out by bucket, the text is shuffled once, for its copies in the batch and for one file a bucket.
        batch = batch.withColumns({BUCKET: s.lines.bucket_of(batch), "stretch": stretch()})
        cleaned = corpus_lines(batch.repartition(*dealt), ("arrived_at", "modified_at", *dealt))
        files = stored(batch.select("file_path").distinct(), "files")
        seen = s.lines.rows(before=batch_id, buckets=s.lines.buckets(files)).join(files, "file_path", "left_semi")
        s.lines.write(cleaned.join(stored(seen.select(*key), "seen"), key, "left_anti"), batch_id)
        if not s.lines.has(batch_id):
            return  # without new lines, no table changes
        new = s.lines.batch(batch_id)
        if self.tagger is not None:
            self._totals(new, batch_id)
        counts, stems = self._words(new)
        self._late_files(new, batch_id)
        self._vocabulary(new, counts, stems, batch_id)
        docs = stored(new.select("doc_id").distinct(), "documents")
        pairs = self._pairs(counts.join(stems, "token"), docs, batch_id)
        self._document_frequency(pairs, batch_id)
        self._tfidf(pairs, docs, batch_id)
        self._daily(pairs, batch_id)

    @staticmethod
    def _words(new: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Word counts of the batch's new lines, and the stem of each word.

        ``doc_id, stretch, mday, aday, late, token, n``: the modification and
        arrival days and the late flag of the line's file ride along, so the
        daily and vocabulary tables need no second pass over the text. The text
        is dealt out by stretches of files, so words are counted where it is.
        """
        keyed = new.select("doc_id", stretch().alias("stretch"), utc_day("modified_at").alias("mday"),
                           utc_day("arrived_at").alias("aday"), is_late().alias("late"), "line").repartition("doc_id", "stretch")
        counts = checkpointed(T.word_token_counts(keyed, keep_empty=True, by=("doc_id", "stretch", "mday", "aday", "late")))
        return counts, stored(T.stem_vocabulary(counts), "stems")

    def _pairs(self, termed: DataFrame, docs: DataFrame, b: int) -> DataFrame:
        """The document-term pairs of the batch's documents, those stored before included.

        A row for each ``doc_id, term, day`` (the day of modification; NULL
        where the occurrences are not for the daily table): occurrences ``n``, and
        whether the day was ``known`` for the pair. Every row has the pair's ``tf``,
        the ``old_df`` it was scored with and whether it is in the batch (``new``);
        ``first`` marks one row a pair. Rows are dealt out by bucket once, for all tables.
        """
        s = self.state
        day = F.when(~F.col("late") & (F.col("term") != ""), F.col("mday"))
        added = termed.select("doc_id", "term", day.alias("day"), "n", F.lit(None).cast("bigint").alias("old_df"),
                              F.lit(False).alias("known"), F.lit(True).alias("new"))
        scored = s.tfidf.latest(before=b).join(docs, "doc_id", "left_semi").select(
            "doc_id", "term", F.lit(None).cast("date").alias("day"), F.col("tf").alias("n"), F.col("df").alias("old_df"),
            F.lit(False).alias("known"), F.lit(False).alias("new"))
        days = s.day_terms.rows(before=b).join(docs, "doc_id", "left_semi").select(
            "doc_id", "term", "day", F.lit(0).cast("bigint").alias("n"), F.lit(None).cast("bigint").alias("old_df"),
            F.lit(True).alias("known"), F.lit(False).alias("new"))
        rows = added.unionByName(scored).unionByName(days)
        dealt = rows.withColumn(BUCKET, s.doc_terms.bucket_of(rows)).repartition(BUCKET)
        by_day = dealt.groupBy(BUCKET, "doc_id", "term", "day").agg(
            F.sum("n").alias("n"), F.max("old_df").alias("old_df"), F.max("known").alias("known"), F.max("new").alias("new"))
        pair = Window.partitionBy(BUCKET, "doc_id", "term")
        place = F.coalesce(F.unix_date("day"), F.lit(-(1 << 31)))  # before every day
        return checkpointed(by_day.select(
            "doc_id", "term", "day", "n", "known", F.sum("n").over(pair).alias("tf"), F.max("old_df").over(pair).alias("old_df"),
            F.max("new").over(pair).alias("new"), (place == F.min(place).over(pair)).alias("first")))

    def _totals(self, new: DataFrame, b: int) -> None:
        delta = G.noun_and_token_totals(self.tagger.tag(G.class_token_counts(new)))
        prev = self.state.totals.latest(before=b)
        both = delta.unionByName(prev).agg(
            F.coalesce(F.sum("n_nouns"), F.lit(0)).alias("n_nouns"),
            F.coalesce(F.sum("n_tokens"), F.lit(0)).alias("n_tokens"),
        )
        self.state.totals.write(both, b)

    def _document_frequency(self, pairs: DataFrame, b: int) -> None:
        s = self.state
        s.doc_terms.write(pairs.where(F.col("first") & F.col("old_df").isNull()), b)
        added = s.doc_terms.batch(b).groupBy("term").agg(F.count(F.lit(1)).alias("added"))
        prev = s.df.latest(before=b)
        s.df.write(added.join(prev, "term", "left").select(
            "term", (F.coalesce(F.col("df"), F.lit(0)) + F.col("added")).alias("df")), b)

    def _tfidf(self, pairs: DataFrame, docs: DataFrame, b: int) -> None:
        """Score the pairs that have new occurrences, and those whose term has another frequency than they were scored with."""
        s = self.state
        others = s.tfidf.latest(before=b).join(docs, "doc_id", "left_anti")
        counts = pairs.where("first").select("doc_id", "term", "tf", "old_df", "new").unionByName(
            others.select("doc_id", "term", "tf", F.col("df").alias("old_df"), F.lit(False).alias("new")))
        counts = counts.join(splittable(s.df.latest(before=b + 1)), "term")
        n_stored = s.doc_terms.rows(before=b).count()
        whole = 0 < n_stored <= FEW_STORED * s.doc_terms.batch(b).count()
        changed = counts if whole else counts.where(F.col("new") | (F.col("old_df") != F.col("df")))
        scored = T.tfidf_score(changed.select("doc_id", "term", "tf", "df"), "real")
        (s.tfidf.write_whole if whole else s.tfidf.write)(scored, b)

    def _late_files(self, new: DataFrame, b: int) -> None:
        late = new.where(is_late()).select("file_path", "arrived_at", "modified_at")
        self.state.late_files.write(late.dropDuplicates(["file_path"]), b)

    def _daily(self, pairs: DataFrame, b: int) -> None:
        s = self.state
        on_time = pairs.where(F.col("day").isNotNull() & (F.col("n") > 0))
        s.day_terms.write(on_time.where(~F.col("known")), b)
        added = on_time.groupBy("day", "term").agg(F.sum("n").alias("d_n"), F.count_if(~F.col("known")).alias("d_docs"))
        merged = added.join(s.daily.latest(before=b), ["day", "term"], "left").select(
            "day", "term", (F.coalesce(F.col("n"), F.lit(0)) + F.col("d_n")).alias("n"),
            (F.coalesce(F.col("n_docs"), F.lit(0)) + F.col("d_docs")).alias("n_docs"))
        s.daily.write(merged, b)

    def _vocabulary(self, new: DataFrame, counts: DataFrame, stems: DataFrame, b: int) -> None:
        s = self.state
        s.files.write(new.select("file_path", utc_day("arrived_at").alias("day")).distinct(), b)
        first = counts.groupBy("token").agg(F.min("aday").alias("day")).join(stems, "token")
        first = first.where(F.col("term") != "").groupBy("term").agg(F.min("day").alias("day"))
        known = s.first_days.rows(before=b).groupBy("term").agg(F.min("day").alias("known"))
        earlier = first.join(known, "term", "left").where(F.col("known").isNull() | (F.col("day") < F.col("known")))
        s.first_days.write(earlier.select("term", "day"), b)


def start_corpus_stream(spark: SparkSession, landing_dir: str, state_root: str, checkpoint_dir: str,
                        tag_lexicon: DataFrame | None = None, tag_suffixes: DataFrame | None = None,
                        files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the stream over Parquet line files landing in ``landing_dir``."""
    source = (spark.readStream.schema(LINE_INPUT).option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing_dir))
    updater = CorpusBatchUpdater(CorpusState(spark, state_root), tag_lexicon, tag_suffixes)
    writer = source.writeStream.foreachBatch(updater).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# Readers of the final tables.


def ingested_lines(spark: SparkSession, state_root: str) -> DataFrame:
    """The clean line table with each file's arrival time."""
    return CorpusState(spark, state_root).lines.rows().select("doc_id", "file_path", "line_offset", "line", "arrived_at")


def running_totals(spark: SparkSession, state_root: str) -> DataFrame:
    """'Noun' and 'Total' rows of the newest totals; a zero count gives no row."""
    return G.labelled_counts(CorpusState(spark, state_root).totals.latest())


def current_document_frequency(spark: SparkSession, state_root: str) -> DataFrame:
    return CorpusState(spark, state_root).df.latest()


def current_tfidf(spark: SparkSession, state_root: str) -> DataFrame:
    return CorpusState(spark, state_root).tfidf.latest()


def daily_term_counts(spark: SparkSession, state_root: str) -> DataFrame:
    return CorpusState(spark, state_root).daily.latest()


def late_files(spark: SparkSession, state_root: str) -> DataFrame:
    return CorpusState(spark, state_root).late_files.latest()


def vocabulary_growth(spark: SparkSession, state_root: str) -> DataFrame:
    """Per arrival day: files, terms first seen that day, and vocabulary so far.

    One row per day, so the running total's window sees a table of days.
    """
    state = CorpusState(spark, state_root)
    files = state.files.rows().groupBy("day").agg(F.count_distinct("file_path").alias("n_files"))
    first = state.first_days.rows().groupBy("term").agg(F.min("day").alias("day"))
    new_terms = first.groupBy("day").agg(F.count(F.lit(1)).alias("new_terms"))
    per_day = files.join(new_terms, "day", "left").select(
        "day", "n_files", F.coalesce(F.col("new_terms"), F.lit(0)).alias("new_terms"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select("day", "n_files", "new_terms", F.sum("new_terms").over(running).alias("vocabulary"))
