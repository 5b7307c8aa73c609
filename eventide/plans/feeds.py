"""Jobs over the message-bus landing: typed ride, fare, telemetry, tweet and invoice tables and their reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources import topic
from eventide.sources.tables import read_table


def _decoded(spark: SparkSession, data_dir: str, name: str, decoder) -> DataFrame:
    landing = read_table(spark, data_dir, "topic_messages")
    return decoder(topic.one_per_offset(topic.messages_of(landing, name)))


def decoded_rides(spark, data_dir):
    return _decoded(spark, data_dir, "taxi-rides", topic.decode_rides)


def decoded_fares(spark, data_dir):
    return _decoded(spark, data_dir, "taxi-fares", topic.decode_fares)


def decoded_car_events(spark, data_dir):
    return _decoded(spark, data_dir, "car-telemetry", topic.decode_car_events)


def decoded_tweets(spark, data_dir):
    return _decoded(spark, data_dir, "tweets", topic.decode_tweets)


def decoded_invoices(spark, data_dir):
    return _decoded(spark, data_dir, "invoices", topic.decode_invoices)


def ingest_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ride events from the taxi-rides topic; malformed lines go to rejects."""
    return topic.valid(decoded_rides(spark, data_dir), topic.RIDE_OUTPUT)


def ingest_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed fares from the taxi-fares topic; malformed lines go to rejects."""
    return topic.valid(decoded_fares(spark, data_dir), topic.FARE_OUTPUT)


def ingest_car_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed car events from the telemetry topic, times converted to UTC."""
    return topic.valid(decoded_car_events(spark, data_dir), topic.CAR_OUTPUT)


def ingest_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language, text and hashtag list of landed tweets, timed by ingestion."""
    return topic.valid(decoded_tweets(spark, data_dir), topic.TWEET_OUTPUT)


def ingest_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed invoices with event time from epoch milliseconds."""
    return topic.valid(decoded_invoices(spark, data_dir), topic.INVOICE_OUTPUT)


def write_ingest(decoded: DataFrame, columns: list[str], table_path: str, rejects_path: str) -> None:
    """Write the typed table and the rejects table (partition, offset, value, reason)."""
    topic.valid(decoded, columns).write.mode("errorifexists").parquet(table_path)
    topic.rejects(decoded).write.mode("errorifexists").parquet(rejects_path)


def filter_english_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tweets whose language is exactly 'en'."""
    tweets = ingest_tweets(spark, data_dir)
    return tweets.filter(F.col("lang") == "en").select("partition", "offset", "text", "tags")


def tweets_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tweets per language per one-second window of ingestion time."""
    tweets = ingest_tweets(spark, data_dir)
    return (
        tweets.groupBy("lang", F.window("ts", "1 second").alias("w"))
        .agg(F.count(F.lit(1)).alias("cnt"))
        .select("lang", "cnt", F.col("w.end").alias("window_end"))
    )


def hashtags(tweets: DataFrame) -> DataFrame:
    return tweets.select("partition", "offset", "ts", F.posexplode("tags").alias("pos", "tag"))


def hashtag_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per hashtag occurrence, case kept."""
    return hashtags(ingest_tweets(spark, data_dir)).select(
        "partition", "offset", F.col("pos").cast("int").alias("pos"), "tag"
    )


def top_hashtag(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent hashtag per one-minute ingestion window; ties go to the smallest tag."""
    counts = (
        hashtags(ingest_tweets(spark, data_dir))
        .groupBy(F.window("ts", "1 minute").alias("w"), "tag")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    best = counts.groupBy("w").agg(F.min(F.struct((-F.col("cnt")).alias("neg"), F.col("tag"))).alias("b"))
    return best.select(F.col("w.end").alias("window_end"), F.col("b.tag").alias("tag"), (-F.col("b.neg")).alias("cnt"))


def words_with_count(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Hashtags occurring exactly ``n`` times in total."""
    counts = hashtags(ingest_tweets(spark, data_dir)).groupBy(F.col("tag").alias("word")).agg(
        F.count(F.lit(1)).alias("cnt")
    )
    return counts.filter(F.col("cnt") == n)


def avg_profit_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice amount sum, count and mean per English month name, ignoring the year."""
    inv = ingest_invoices(spark, data_dir)
    return (
        inv.groupBy(F.date_format("created_time", "MMMM").alias("month"))
        .agg(F.sum("total_amount").cast("decimal(22,2)").alias("total"), F.count(F.lit(1)).alias("cnt"))
        .select("month", "total", "cnt", (F.col("total").cast("double") / F.col("cnt")).alias("avg"))
    )


def profit_per_arrival_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice amount sum and count per store in two-second windows of arrival (processing) time."""
    landing = read_table(spark, data_dir, "topic_messages")
    msgs = topic.one_per_offset(topic.messages_of(landing, "invoices"))
    inv = topic.decode_invoices(msgs).filter(F.col("problem").isNull())
    return (
        inv.groupBy("store_id", F.window("landed_at", "2 seconds").alias("w"))
        .agg(F.sum("total_amount").cast("decimal(22,2)").alias("total"), F.count(F.lit(1)).alias("cnt"))
        .select("store_id", F.col("w.start").alias("window_start"), "total", "cnt")
    )


def invoices_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices per store in tumbling five-minute event-time windows."""
    inv = ingest_invoices(spark, data_dir)
    return (
        inv.groupBy("store_id", F.window("created_time", "5 minutes").alias("w"))
        .agg(F.count(F.lit(1)).alias("cnt"))
        .select("store_id", F.col("w.start").alias("window_start"), "cnt")
    )


# ---------------------------------------------------------------- DuckDB statements
def _dedup_sql(name: str) -> str:
    return (
        "(SELECT DISTINCT ON (partition, \"offset\") partition, \"offset\", value, landed_at FROM topic_messages "
        f"WHERE topic = '{name}' ORDER BY partition, \"offset\", landed_at)"
    )


_NUM = "'^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$'"
_INT = "'^[+-]?[0-9]+$'"


def _f(i: int) -> str:
    return f"string_split(value, ',')[{i + 1}]"


def _flt(i: int) -> str:
    return f"CASE WHEN {_f(i)} = '' THEN 0.0::FLOAT WHEN regexp_matches({_f(i)}, {_NUM}) THEN TRY_CAST({_f(i)} AS FLOAT) END"


def _lng(i: int, kind: str = "BIGINT") -> str:
    return f"CASE WHEN regexp_matches({_f(i)}, {_INT}) THEN TRY_CAST({_f(i)} AS {kind}) END"


def _tm(i: int) -> str:
    return f"CASE WHEN length({_f(i)}) = 19 THEN try_strptime({_f(i)}, '%Y-%m-%d %H:%M:%S') END"


INGEST_RIDES_SQL = f"""
SELECT partition, "offset", ride_id, is_start, start_time, end_time, start_lon, start_lat, end_lon, end_lat,
       passenger_cnt, taxi_id, driver_id, CASE WHEN is_start THEN start_time ELSE end_time END AS event_time
FROM (
  SELECT partition, "offset", value, {_lng(0)} AS ride_id, {_f(1)} = 'START' AS is_start, {_f(1)} AS kind,
         CASE WHEN {_f(1)} = 'START' THEN {_tm(2)} ELSE {_tm(3)} END AS start_time,
         CASE WHEN {_f(1)} = 'START' THEN {_tm(3)} ELSE {_tm(2)} END AS end_time,
         {_flt(4)} AS start_lon, {_flt(5)} AS start_lat, {_flt(6)} AS end_lon, {_flt(7)} AS end_lat,
         {_lng(8, 'SMALLINT')} AS passenger_cnt, {_lng(9)} AS taxi_id, {_lng(10)} AS driver_id,
         len(string_split(value, ',')) AS n
  FROM {_dedup_sql('taxi-rides')})
WHERE value IS NOT NULL AND n = 11 AND kind IN ('START', 'END') AND start_time IS NOT NULL AND end_time IS NOT NULL
  AND ride_id IS NOT NULL AND start_lon IS NOT NULL AND start_lat IS NOT NULL AND end_lon IS NOT NULL
  AND end_lat IS NOT NULL AND passenger_cnt IS NOT NULL AND taxi_id IS NOT NULL AND driver_id IS NOT NULL
"""


def _money(i: int) -> str:
    return (f"CASE WHEN {_f(i)} = '' THEN 0::DECIMAL(12,2) WHEN regexp_matches({_f(i)}, {_NUM}) "
            f"THEN CAST(TRY_CAST({_f(i)} AS DECIMAL(38,10)) AS DECIMAL(12,2)) END")


INGEST_FARES_SQL = f"""
SELECT partition, "offset", ride_id, taxi_id, driver_id, start_time, payment_type, tip, tolls, total_fare FROM (
  SELECT partition, "offset", value, {_lng(0)} AS ride_id, {_lng(1)} AS taxi_id, {_lng(2)} AS driver_id,
         {_tm(3)} AS start_time, {_f(4)} AS payment_type, {_money(5)} AS tip, {_money(6)} AS tolls,
         {_money(7)} AS total_fare, len(string_split(value, ',')) AS n
  FROM {_dedup_sql('taxi-fares')})
WHERE value IS NOT NULL AND n = 8 AND ride_id IS NOT NULL AND taxi_id IS NOT NULL AND driver_id IS NOT NULL
  AND start_time IS NOT NULL AND tip IS NOT NULL AND tolls IS NOT NULL AND total_fare IS NOT NULL
"""

_INVOICES_SQL = f"""
(SELECT partition, "offset", landed_at,
        json_extract_string(j, '$.InvoiceNumber') AS num,
        json_extract_string(j, '$.CreatedTime') AS ct,
        json_extract_string(j, '$.StoreID') AS store_id,
        json_extract_string(j, '$.TotalAmount') AS amt
 FROM (SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j
       FROM {_dedup_sql('invoices')}) WHERE j IS NOT NULL)
"""

INGEST_INVOICES_SQL = f"""
SELECT partition, "offset", num AS invoice_number, make_timestamp(CAST(ct AS BIGINT) * 1000) AS created_time, store_id,
       CAST(CAST(amt AS DECIMAL(38,10)) AS DECIMAL(12,2)) AS total_amount
FROM {_INVOICES_SQL}
WHERE regexp_full_match(ct, '[0-9]+') AND regexp_full_match(num, '-?[0-9]+') AND store_id IS NOT NULL
  AND regexp_matches(amt, {_NUM})
"""

INVOICES_PER_STORE_SQL = f"""
SELECT store_id, make_timestamp(epoch_us(created_time) // 300000000 * 300000000) AS window_start, count(*) AS cnt
FROM ({INGEST_INVOICES_SQL}) GROUP BY 1, 2
"""

AVG_PROFIT_PER_MONTH_SQL = f"""
SELECT strftime(created_time, '%B') AS month, CAST(sum(total_amount) AS DECIMAL(22,2)) AS total, count(*) AS cnt,
       CAST(sum(total_amount) AS DOUBLE) / count(*) AS avg
FROM ({INGEST_INVOICES_SQL}) GROUP BY 1
"""

_TWEETS_SQL = f"""
(SELECT partition, "offset", landed_at AS ts,
        coalesce(json_extract_string(j, '$.lang'), '') AS lang,
        coalesce(json_extract_string(j, '$.text'), '') AS text,
        coalesce(list_filter(json_extract_string(j, '$.entities.hashtags[*].text'), lambda x: x IS NOT NULL),
                 []::VARCHAR[]) AS tags
 FROM (SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j
       FROM {_dedup_sql('tweets')}) WHERE j IS NOT NULL)
"""

FILTER_ENGLISH_TWEETS_SQL = f"SELECT partition, \"offset\", text, tags FROM {_TWEETS_SQL} WHERE lang = 'en'"

TWEETS_PER_LANGUAGE_SQL = f"""
SELECT lang, count(*) AS cnt, make_timestamp((epoch_us(ts) // 1000000 + 1) * 1000000) AS window_end
FROM {_TWEETS_SQL} GROUP BY lang, 3
"""

HASHTAG_OCCURRENCES_SQL = f"""
SELECT partition, "offset", CAST(generate_subscripts(tags, 1) - 1 AS INTEGER) AS pos, unnest(tags) AS tag
FROM {_TWEETS_SQL}
"""

WORDS_WITH_COUNT_SQL = f"""
SELECT tag AS word, count(*) AS cnt FROM (SELECT unnest(tags) AS tag FROM {_TWEETS_SQL}) GROUP BY 1 HAVING count(*) = 2
"""

TOP_HASHTAG_SQL = f"""
SELECT window_end, tag, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, tag) AS r FROM (
    SELECT make_timestamp((epoch_us(ts) // 60000000 + 1) * 60000000) AS window_end, tag, count(*) AS cnt
    FROM (SELECT ts, unnest(tags) AS tag FROM {_TWEETS_SQL}) GROUP BY 1, 2))
WHERE r = 1
"""

INGEST_TWEETS_SQL = f"SELECT partition, \"offset\", lang, text, tags, ts FROM {_TWEETS_SQL}"

PROFIT_PER_ARRIVAL_WINDOW_SQL = f"""
SELECT store_id, make_timestamp(epoch_us(landed_at) // 2000000 * 2000000) AS window_start,
       CAST(sum(CAST(CAST(amt AS DECIMAL(38,10)) AS DECIMAL(12,2))) AS DECIMAL(22,2)) AS total, count(*) AS cnt
FROM {_INVOICES_SQL}
WHERE regexp_full_match(ct, '[0-9]+') AND regexp_full_match(num, '-?[0-9]+') AND store_id IS NOT NULL
  AND regexp_matches(amt, {_NUM})
GROUP BY 1, 2
"""


def _cf(i: int) -> str:
    return f"regexp_split_to_array(value, '[,;][ \\t]*')[{i + 1}]"


def _cflt(i: int) -> str:
    return f"CASE WHEN {_cf(i)} = '' THEN 0.0::FLOAT WHEN regexp_matches({_cf(i)}, {_NUM}) THEN TRY_CAST({_cf(i)} AS FLOAT) END"


INGEST_CAR_EVENTS_SQL = f"""
SELECT partition, "offset", car_id, event_id, consumption, speed, throttle, engine_load, lon, lat, ts FROM (
  SELECT partition, "offset", {_cf(0)} AS car_id, {_cf(1)} AS event_id, {_cflt(7)} AS consumption, {_cflt(9)} AS speed,
         {_cflt(12)} AS throttle, {_cflt(19)} AS engine_load, {_cflt(20)} AS lon, {_cflt(21)} AS lat,
         CASE WHEN regexp_full_match({_cf(22)}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}[+-][0-9]{{4}}')
              THEN try_strptime({_cf(22)}, '%Y-%m-%dT%H:%M:%S%z') END AS ts,
         len(regexp_split_to_array(value, '[,;][ \\t]*')) AS n
  FROM {_dedup_sql('car-telemetry')} WHERE value IS NOT NULL)
WHERE n = 23 AND ts IS NOT NULL AND car_id IS NOT NULL AND event_id IS NOT NULL AND consumption IS NOT NULL
  AND speed IS NOT NULL AND throttle IS NOT NULL AND engine_load IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL
"""
