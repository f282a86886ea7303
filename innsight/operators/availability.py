"""Matching booking requests to rooms.

A request asks for ``[begin_date, end_date)`` for ``adults + kids`` guests,
with an optional room (``room_pref``) and bed type (``bed_pref``); ``Any``
in either field, in any case, matches everything.

Interval overlap has no equi-join key, so stays and requests are both
expanded into week buckets over the closed span of their dates, joined on
the bucket (and room), tested exactly, and each pair is kept only in the
first bucket the two spans share.  Stays are first cut to the span all
requests cover, a plain date filter that Parquet pushes down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innsight.functions.ranking import broadcast_if_small, dense_row_numbers, number_within
from innsight.functions.stays import (
    bucket_of,
    blocks,
    dated_stays,
    first_shared_bucket,
    span_high,
    span_low,
)
from innsight.schemas import ROOM_COLUMNS
from innsight.session import ensure_checkpoint_dir

ALTERNATIVES = 5
# Most distinct (capacity, beds) room kinds expected; a larger inventory
# still works, it just is not broadcast.
MAX_BROADCAST_KINDS = 100_000
# Most pairs of (date range, week) sent to every task; more are joined by week.
MAX_BROADCAST_RANGES = 500_000
# Rooms that share one list of free rooms per wish; a list never grows beyond this.
ROOMS_PER_BLOCK = 8192
# Most lists (at most 1.5 KB each), requests and rooms sent to every task when offers are written out; more are shuffled.
MAX_BROADCAST_LISTS = 100_000
MAX_BROADCAST_REQUESTS = 1_000_000
MAX_BROADCAST_ROOMS = 2_000_000
WISH = ["begin_date", "end_date", "guests", "room_pref", "bed_pref"]


def guests_col():
    return (F.col("adults") + F.col("kids")).cast("int")


def capacity_check(requests: DataFrame, rooms: DataFrame) -> DataFrame:
    """Whether the largest room can hold each request's party.

    ``largest`` is a scalar subquery (one value), so no join is needed.
    Columns: request_id, guests, fits.
    """
    largest = rooms.select(F.max("max_occ")).scalar()
    guests = guests_col()
    return requests.select(
        "request_id",
        guests.alias("guests"),
        F.coalesce(guests <= largest, F.lit(False)).alias("fits"),
    )


def eligible_requests(requests: DataFrame, rooms: DataFrame) -> DataFrame:
    """Requests that pass the capacity check, with their party size as ``guests``."""
    return requests.withColumn("guests", guests_col()).where(F.col("guests") <= rooms.select(F.max("max_occ")).scalar())


def _span_filter(stays: DataFrame, lo, hi) -> DataFrame:
    """Stays whose closed date span meets ``[lo, hi]`` (pushable comparisons)."""
    i, o = F.col("check_in"), F.col("check_out")
    return stays.where(((o >= F.lit(lo)) | (i >= F.lit(lo))) & ((i <= F.lit(hi)) | (o <= F.lit(hi))))


def _bucketed(df: DataFrame, a: str, b: str, lo, hi, prefix: str) -> DataFrame:
    """Explode rows over the week buckets of their closed span, clipped to ``[lo, hi]``."""
    first = F.greatest(bucket_of(span_low(a, b)), bucket_of(F.lit(lo)))
    last = F.least(bucket_of(span_high(a, b)), bucket_of(F.lit(hi)))
    return df.select(
        "*",
        span_low(a, b).alias(f"{prefix}_lo"),
        F.explode(F.sequence(first, last)).alias("bucket"),
    )


def _request_span(requests: DataFrame):
    """First and last day over all requests' closed spans (one small aggregate)."""
    row = requests.where(F.col("begin_date").isNotNull() & F.col("end_date").isNotNull()).agg(
        F.min(span_low("begin_date", "end_date")).alias("lo"),
        F.max(span_high("begin_date", "end_date")).alias("hi"),
    ).first()
    return row["lo"], row["hi"]


def blocking_pairs(
    requests: DataFrame, reservations: DataFrame, keys: tuple[str, ...] = (), span: tuple | None = None
) -> DataFrame:
    """Rows of ``requests`` joined to every stay that blocks them.

    ``requests`` needs ``begin_date`` and ``end_date`` plus ``keys`` (for
    example ``room_code``) that must also match the stay.  Returns the
    request columns plus ``code``, ``stay_room``; a pair appears once per
    stay row (copies of a code appear once per copy).  ``span`` (first and
    last day of all request spans) may be passed when already known.
    """
    lo, hi = span if span is not None else _request_span(requests)
    if lo is None:
        return requests.limit(0).withColumn("code", F.lit(None).cast("long")).withColumn(
            "stay_room", F.lit(None).cast("string")
        )
    req = _bucketed(
        requests.where(F.col("begin_date").isNotNull() & F.col("end_date").isNotNull()),
        "begin_date", "end_date", lo, hi, "r",
    )
    stays = _span_filter(
        reservations.where(F.col("check_in").isNotNull() & F.col("check_out").isNotNull()), lo, hi
    ).select("code", F.col("room_code").alias("stay_room"), "check_in", "check_out")
    stays = _bucketed(stays, "check_in", "check_out", lo, hi, "s")
    stays = stays.withColumnRenamed("bucket", "s_bucket")
    on = [F.col("bucket") == F.col("s_bucket")] + [F.col(k) == F.col("stay_room") for k in keys]
    joined = req.join(stays, on)
    hit = blocks("check_in", "check_out", "begin_date", "end_date") & (
        F.col("bucket") == first_shared_bucket("s_lo", "r_lo")
    )
    return joined.where(hit).drop("bucket", "s_bucket", "r_lo", "s_lo", "check_in", "check_out")


def blocked_ranges(ranges: DataFrame, reservations: DataFrame, *columns: str) -> DataFrame:
    """(begin_date, end_date) and ``columns`` of the stay, for each distinct date range and stay that blocks it.

    Many requests want the same dates, so ``ranges`` are few: at most the days
    ahead times the lengths of stays.  They are broadcast after a count, and
    the stays are then read once and never shuffled by date, however many fall
    in the same weeks.
    """
    ranges = ranges.select("begin_date", "end_date").where("begin_date is not null and end_date is not null").distinct()
    lo, hi = _request_span(ranges)
    if lo is None:
        return ranges.crossJoin(reservations.select(*columns).limit(0))
    spread = broadcast_if_small(_bucketed(ranges, "begin_date", "end_date", lo, hi, "r"), MAX_BROADCAST_RANGES)
    dated = reservations.where("check_in is not null and check_out is not null").select("check_in", "check_out", *columns)
    stays = _bucketed(_span_filter(dated, lo, hi), "check_in", "check_out", lo, hi, "s").withColumnRenamed("bucket", "s_bucket")
    hit = blocks("check_in", "check_out", "begin_date", "end_date") & (F.col("bucket") == first_shared_bucket("s_lo", "r_lo"))
    return stays.join(spread, F.col("bucket") == F.col("s_bucket")).where(hit).select("begin_date", "end_date", *columns)


def stay_conflicts(requests: DataFrame, reservations: DataFrame) -> DataFrame:
    """(request_id, room_code, code) for every stay, in any room, that blocks a request.

    Copies are dropped before stays meet the requests: pairs of the two are far
    more than stays, and are neither shuffled nor kept.
    """
    req = requests.select("request_id", "begin_date", "end_date")
    lo, hi = _request_span(req)
    near = reservations if lo is None else _span_filter(reservations, lo, hi)
    stays = blocked_ranges(req, dated_stays(near, "room_code"), "room_code", "code")
    return stays.join(broadcast_if_small(req, MAX_BROADCAST_RANGES), ["begin_date", "end_date"]).select(
        "request_id", "room_code", "code")


def _bed_ok(bed_pref, bed_type):
    pref = F.lower(bed_pref)
    return (pref == "any") | (pref == F.lower(bed_type))


def ranked_rooms(rooms: DataFrame) -> DataFrame:
    """Rooms with ``room_rank``: their position in room-code order (1, 2, ...)."""
    return dense_row_numbers(rooms.select(*ROOM_COLUMNS), ["room_code"], name="room_rank")


def _matching(asked: DataFrame, rooms: DataFrame) -> DataFrame:
    """``asked`` joined to the rooms that meet its ``room_pref``, ``bed_pref`` and ``guests``.

    Rows naming a room join on the room code.  ``Any`` rows join
    through the room kinds (lower-cased bed type, capacity): a small table,
    broadcast after a count, turns the theta condition into an equi-join
    key, so the large rooms side never meets a cartesian product.
    """
    room_cols = rooms.select(*ROOM_COLUMNS, *(["room_rank"] if "room_rank" in rooms.columns else []))
    named = asked.where(F.lower("room_pref") != "any").join(
        room_cols, F.col("room_pref") == room_cols["room_code"]
    ).where(_bed_ok(F.col("bed_pref"), F.col("bed_type")) & (F.col("max_occ") >= F.col("guests")))
    kinds = rooms.select(F.lower("bed_type").alias("k_bed"), F.col("max_occ").alias("k_occ")).where(
        F.col("k_occ").isNotNull()
    ).distinct()
    kinds = broadcast_if_small(kinds, MAX_BROADCAST_KINDS)
    any_room = asked.where(F.lower("room_pref") == "any")
    asked_kinds = any_room.join(
        kinds, _bed_ok(F.col("bed_pref"), F.col("k_bed")) & (F.col("k_occ") >= F.col("guests"))
    )
    keyed_rooms = room_cols.withColumn("k_bed2", F.lower("bed_type"))
    anyone = asked_kinds.join(
        keyed_rooms,
        (asked_kinds["k_bed"].eqNullSafe(keyed_rooms["k_bed2"])) & (asked_kinds["k_occ"] == keyed_rooms["max_occ"]),
    )
    cols = [*asked.columns, *room_cols.columns]
    return named.select(*cols).unionByName(anyone.select(*cols))


def _dated_wishes(requests: DataFrame, rooms: DataFrame) -> DataFrame:
    return eligible_requests(requests, rooms).where(
        F.col("begin_date").isNotNull() & F.col("end_date").isNotNull()
    ).select("request_id", *WISH)


def candidate_rooms(requests: DataFrame, rooms: DataFrame) -> DataFrame:
    """Rooms meeting each eligible request's room, bed and size wishes (dates ignored)."""
    return _matching(_dated_wishes(requests, rooms), rooms).drop("room_pref", "bed_pref", "guests")


def _room_bits(rooms: DataFrame, *keys: str) -> DataFrame:
    """The rooms (``room_rank``) of each ``keys`` as bits: one row per block of rooms and word of 64."""
    place = F.col("room_rank") % ROOMS_PER_BLOCK
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
    return rooms.groupBy(
        *keys, F.floor(F.col("room_rank") / ROOMS_PER_BLOCK).cast("int").alias("block"), F.floor(place / 64).cast("int").alias("word"),
    ).agg(F.bit_or(bit).alias("bits"))


def taken_rooms(ranges: DataFrame, ranked: DataFrame, reservations: DataFrame) -> DataFrame:
    """(begin_date, end_date, block, taken): the rooms of each block taken on a date range, as words of 64 bits.

    Stays are first reduced to the rooms taken per night, of which there are never
    more than rooms times nights; a range takes those of its nights.  A range that
    ends no later than it begins meets ordinary stays on its two dates, and other
    such stays by the booking rules as they are.
    """
    ranges = ranges.select("begin_date", "end_date").where("begin_date is not null and end_date is not null").distinct()
    lo, hi = (F.lit(day).cast("date") for day in _request_span(ranges))
    places = broadcast_if_small(ranked.select("room_code", "room_rank"), MAX_BROADCAST_ROOMS)
    plain, last = F.col("begin_date") < F.col("end_date"), F.date_sub("end_date", 1)
    nights = ranges.select("*", plain.alias("plain"), F.explode(
        F.when(plain, F.sequence("begin_date", last)).otherwise(F.array("begin_date", last))).alias("night"))

    odd = F.col("check_out") <= F.col("check_in")
    dated = reservations.where("check_in is not null and check_out is not null")
    before_out = F.date_sub("check_out", 1)
    held = _span_filter(dated, lo, hi).select(
        "room_code", odd.alias("odd"), F.greatest(F.least("check_in", before_out), F.date_sub(lo, 1)).alias("first"),
        F.least(F.greatest("check_in", before_out), hi).alias("last")).where("first <= last").join(places, "room_code")
    by_night = _room_bits(held.select("odd", "room_rank", F.explode(F.sequence("first", "last")).alias("night")), "night", "odd")
    columns = ["begin_date", "end_date", "block", "word", "bits"]
    found = by_night.join(broadcast_if_small(nights, MAX_BROADCAST_RANGES), "night").where("plain or not odd").select(*columns)
    both_odd = blocked_ranges(ranges.where(~plain), dated.where(odd), "room_code").join(places, "room_code")
    every = _room_bits(ranked).select("block", "word", F.lit(0).cast("long").alias("bits")).crossJoin(
        broadcast_if_small(ranges, MAX_BROADCAST_RANGES))
    words = found.unionByName(_room_bits(both_odd, "begin_date", "end_date")).unionByName(every.select(*columns)).groupBy(
        *columns[:4]).agg(F.bit_or("bits").alias("bits"))
    return words.groupBy(*columns[:3]).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("word", "bits"))), lambda x: x["bits"]).alias("taken"))


def free_matches(requests: DataFrame, ranked: DataFrame, reservations: DataFrame) -> DataFrame:
    """The free rooms that meet each request's wishes: request_id, earlier, free.

    ``free`` lists room ranks (``ranked`` comes from :func:`ranked_rooms`) in
    order, for one block of ROOMS_PER_BLOCK rooms; ``earlier`` is how many free
    rooms the blocks before it hold.  Blocks without a free room have no row.

    Requests times rooms grows with the square of the business, so these pairs
    are never shuffled or written down.  Rooms that meet a wish and rooms taken
    on a date range are kept as one bit each, and every distinct wish takes the
    difference.  Its bits are saved; the lists are read off them where needed.
    """
    ensure_checkpoint_dir(requests.sparkSession)
    any_room = F.lower("room_pref") == "any"
    wishes = _dated_wishes(requests, ranked).withColumn(
        "room_pref", F.when(any_room, "any").otherwise(F.col("room_pref"))).withColumn("bed_pref", F.lower("bed_pref"))
    kind = ["guests", "room_pref", "bed_pref"]
    listed = F.sort_array(F.collect_list(F.struct("word", "bits")))
    fitting = _room_bits(_matching(wishes.select(*kind).distinct(), ranked), *kind).groupBy(*kind, "block").agg(listed.alias("rooms")).select(
        *kind, "block", F.col("rooms.word").alias("words"), F.col("rooms.bits").alias("fitting")).checkpoint(eager=True)
    blocks_asked = wishes.select(*WISH).distinct().join(fitting.select(*kind, "block"), kind)
    lists = blocks_asked.join(taken_rooms(wishes, ranked, reservations), ["begin_date", "end_date", "block"]).join(
        broadcast_if_small(fitting, MAX_BROADCAST_LISTS), [*kind, "block"])
    left = F.zip_with("words", "fitting", lambda w, f: f.bitwiseAND(F.bitwise_not(F.get("taken", w))))
    size = F.aggregate("bits", F.lit(0).cast("long"), lambda n, b: n + F.bit_count(b))
    before = Window.partitionBy(*WISH).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    partitions = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    free = lists.select(*WISH, "block", "words", left.alias("bits")).where(F.exists("bits", lambda b: b != 0)).repartition(
        partitions, *WISH).select(*WISH, "block", F.coalesce(F.sum(size).over(before), F.lit(0)).alias("earlier"), "words", "bits").checkpoint(eager=True)
    ranks = F.flatten(F.zip_with("words", "bits", lambda w, b: F.transform(
        F.filter(F.sequence(F.lit(0), F.lit(63)), lambda i: F.getbit(b, i) == 1),
        lambda i: F.col("block") * ROOMS_PER_BLOCK + w * 64 + i)))
    # columns under new names, since streamed requests can't be joined to what was made from them otherwise
    listed = free.select(*[F.col(c).alias(f"of_{c}") for c in WISH], "earlier", ranks.alias("free"))
    return listed.join(broadcast_if_small(wishes, MAX_BROADCAST_REQUESTS), [F.col(f"of_{c}") == F.col(c) for c in WISH]).select(
        "request_id", "earlier", "free")


def numbered_rooms(free: DataFrame, ranked: DataFrame, picks: DataFrame | None = None) -> DataFrame:
    """The rooms on the lists of :func:`free_matches`, numbered per request.

    With ``picks`` (distinct request_id, option_no) only these are looked up in the lists.
    """
    if picks is None:
        each = free.select("request_id", "earlier", F.posexplode("free").alias("at", "room_rank"))
    else:
        at = (F.col("option_no") - F.col("earlier") - 1).cast("int")
        each = free.join(picks, "request_id").where((at >= 0) & (at < F.size("free"))).select(
            "request_id", "earlier", at.alias("at"), F.get("free", at).alias("room_rank"))
    return each.join(broadcast_if_small(ranked, MAX_BROADCAST_ROOMS), "room_rank").select(
        "request_id", (F.col("earlier") + F.col("at") + 1).cast("int").alias("option_no"), *ROOM_COLUMNS)


def available_rooms(requests: DataFrame, rooms: DataFrame, reservations: DataFrame) -> DataFrame:
    """Free rooms meeting each request's wishes, numbered by room code.

    An ``Any`` request can match most of the inventory, so rooms are numbered
    by their place in the lists of :func:`free_matches`, without a window.
    Columns: request_id, option_no, then the seven room columns.
    """
    ranked = ranked_rooms(rooms)
    return numbered_rooms(free_matches(requests, ranked, reservations), ranked)


def alternative_rooms(requests: DataFrame, rooms: DataFrame, k: int = ALTERNATIVES) -> DataFrame:
    """The ``k`` rooms closest to each eligible request's party size.

    similarity = least(|max_occ - guests|, |beds - guests|) over rooms with
    ``max_occ >= guests`` and known beds; ties go to the lower room code.
    Dates and preferences are ignored, so an occupied room can be offered.
    The kept rooms are numbered by room code, not by similarity.

    Similarity depends only on a room's (max_occ, beds), so each kind keeps
    its ``k`` lowest room codes first (a partial top-k before any shuffle);
    requests then meet kinds, never the full room table.
    """
    req = eligible_requests(requests, rooms).where(F.col("adults").isNotNull() & F.col("kids").isNotNull())
    req = req.select("request_id", "guests")
    usable = rooms.select(*ROOM_COLUMNS).where(F.col("beds").isNotNull() & F.col("max_occ").isNotNull())
    per_kind = Window.partitionBy("max_occ", "beds").orderBy("room_code")
    best_of_kind = usable.withColumn("_r", F.row_number().over(per_kind)).where(F.col("_r") <= k).drop("_r")
    kinds = broadcast_if_small(
        usable.select(F.col("max_occ").alias("k_occ"), F.col("beds").alias("k_beds")).distinct(), MAX_BROADCAST_KINDS
    )
    req_kinds = req.join(kinds, F.col("k_occ") >= F.col("guests"))
    sim = F.least(F.abs(F.col("max_occ") - F.col("guests")), F.abs(F.col("beds") - F.col("guests"))).cast("int")
    pairs = req_kinds.join(
        best_of_kind, (F.col("k_occ") == F.col("max_occ")) & (F.col("k_beds") == F.col("beds"))
    ).withColumn("similarity", sim)
    by_score = Window.partitionBy("request_id").orderBy("similarity", "room_code")
    kept = pairs.withColumn("_r", F.row_number().over(by_score)).where(F.col("_r") <= k)
    return number_within(kept, "request_id", ["room_code"]).select(
        "request_id", "option_no", *ROOM_COLUMNS, "similarity"
    )


def room_offers(
    requests: DataFrame, rooms: DataFrame, reservations: DataFrame, k: int = ALTERNATIVES, choices: DataFrame | None = None
) -> DataFrame:
    """Each request's offer list: free matching rooms, else its alternatives.

    ``match_kind`` tells which.  Requests failing the capacity check get no
    rows; requests without dates get alternatives.  With ``choices``
    (request_id, option_no) only the chosen offers are returned, and the others
    are never written out.
    """
    picks = None if choices is None else choices.select("request_id", "option_no").dropna().distinct()
    ranked = ranked_rooms(rooms)
    free = free_matches(requests, ranked, reservations)
    exact = numbered_rooms(free, ranked, picks).withColumn("match_kind", F.lit("exact"))
    others = requests.join(free.select("request_id").distinct(), "request_id", "left_anti")
    alt = alternative_rooms(others, ranked, k).withColumn("match_kind", F.lit("alternative"))
    if picks is not None:
        alt = alt.join(picks, ["request_id", "option_no"], "left_semi")
    cols = ["request_id", "option_no", "match_kind", *ROOM_COLUMNS]
    return exact.select(*cols).unionByName(alt.select(*cols))


def occupied_alternatives(offers: DataFrame, requests: DataFrame, reservations: DataFrame) -> DataFrame:
    """Alternative offers whose room is already taken for the requested dates.

    Alternatives ignore dates, so this flags the ones a guest could not
    actually use, with the number of distinct stays blocking each.  Many
    requests are offered the same few rooms for the same dates, so stays are
    counted once for each of these and never shuffled to meet them.
    """
    ensure_checkpoint_dir(requests.sparkSession)
    alt = offers.where(F.col("match_kind") == "alternative").select("request_id", "option_no", "room_code")
    dated = requests.select("request_id", "begin_date", "end_date").where(
        F.col("begin_date").isNotNull() & F.col("end_date").isNotNull()
    )
    place = ["room_code", "begin_date", "end_date"]
    wanted = alt.join(dated, "request_id").checkpoint(eager=True)
    places = broadcast_if_small(wanted.select(*place).distinct(), MAX_BROADCAST_RANGES)
    blocked = blocking_pairs(places, reservations, ("room_code",), _request_span(requests)).groupBy(*place).agg(
        F.countDistinct("code").alias("blocking_stays"))
    return wanted.join(blocked, place).select("request_id", "option_no", "room_code", "blocking_stays")


def unmet_demand_by_night(requests: DataFrame, free: DataFrame) -> DataFrame:
    """Per requested night: requests wanting it, those without a row in ``free``, guests asked for.

    ``free`` has the requests with an exact free room; their lists
    (:func:`free_matches`) are enough, the rooms themselves aren't needed.
    """
    served = free.select("request_id").distinct().withColumn("_served", F.lit(True))
    wanted = requests.where(
        F.col("begin_date").isNotNull() & F.col("end_date").isNotNull() & (F.col("begin_date") < F.col("end_date"))
    ).join(served, "request_id", "left")
    nights = wanted.select(
        F.explode(F.sequence("begin_date", F.date_sub("end_date", 1))).alias("night"),
        F.col("_served").isNull().alias("_unmet"),
        (F.coalesce("adults", F.lit(0)) + F.coalesce("kids", F.lit(0))).alias("_g"),
    )
    return nights.groupBy("night").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(F.col("_unmet").cast("long")).alias("unmet"),
        F.sum("_g").cast("long").alias("guests_wanted"),
    )

# The same results stated in DuckDB SQL, written as the plain nested definitions.

_BLOCKS = """(({i} <= {b} AND {b} < {o}) OR ({i} < {e} AND {e} <= {o}) OR ({b} <= {i} AND {o} <= {e}))"""

CAPACITY_CHECK_SQL = """
SELECT request_id, CAST(adults + kids AS INTEGER) AS guests,
       coalesce(adults + kids <= (SELECT max(max_occ) FROM rooms), false) AS fits
FROM requests
"""

STAY_CONFLICTS_SQL = """
SELECT DISTINCT q.request_id, v.room_code, v.code
FROM requests q JOIN reservations v
  ON q.begin_date IS NOT NULL AND q.end_date IS NOT NULL
 AND v.check_in IS NOT NULL AND v.check_out IS NOT NULL
 AND """ + _BLOCKS.format(i="v.check_in", o="v.check_out", b="q.begin_date", e="q.end_date")

_ELIGIBLE = """
elig AS (
  SELECT q.*, q.adults + q.kids AS guests FROM requests q
  WHERE q.adults IS NOT NULL AND q.kids IS NOT NULL
    AND q.adults + q.kids <= (SELECT max(max_occ) FROM rooms)
)"""

_EXACT = _ELIGIBLE + """,
cand AS (
  SELECT e.request_id, e.begin_date, e.end_date, r.*
  FROM elig e JOIN rooms r
    ON e.begin_date IS NOT NULL AND e.end_date IS NOT NULL AND r.max_occ >= e.guests
   AND (lower(e.room_pref) = 'any' OR e.room_pref = r.room_code)
   AND (lower(e.bed_pref) = 'any' OR lower(e.bed_pref) = lower(r.bed_type))
),
free AS (
  SELECT c.* FROM cand c
  WHERE NOT EXISTS (
    SELECT 1 FROM reservations v
    WHERE v.room_code = c.room_code AND v.check_in IS NOT NULL AND v.check_out IS NOT NULL
      AND """ + _BLOCKS.format(i="v.check_in", o="v.check_out", b="c.begin_date", e="c.end_date") + """
  )
),
exact AS (
  SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY room_code) AS INTEGER) AS option_no,
         room_code, room_name, beds, bed_type, max_occ, base_price, decor
  FROM free
)"""

_ALTERNATIVE = """,
alt_cand AS (
  SELECT e.request_id, r.*, CAST(least(abs(r.max_occ - e.guests), abs(r.beds - e.guests)) AS INTEGER) AS similarity
  FROM elig e JOIN rooms r ON r.max_occ >= e.guests AND r.beds IS NOT NULL
),
alt_top AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY similarity, room_code) AS rk FROM alt_cand
),
alternative AS (
  SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY room_code) AS INTEGER) AS option_no,
         room_code, room_name, beds, bed_type, max_occ, base_price, decor, similarity
  FROM alt_top WHERE rk <= 5
)"""

_OFFERS = "WITH " + _EXACT + _ALTERNATIVE + """,
offers AS (
  SELECT request_id, option_no, 'exact' AS match_kind, room_code, room_name, beds, bed_type, max_occ, base_price, decor
  FROM exact
  UNION ALL
  SELECT request_id, option_no, 'alternative', room_code, room_name, beds, bed_type, max_occ, base_price, decor
  FROM alternative WHERE request_id NOT IN (SELECT request_id FROM exact)
)"""

AVAILABLE_ROOMS_SQL = "WITH " + _EXACT + "\nSELECT * FROM exact"

ALTERNATIVE_ROOMS_SQL = "WITH " + _ELIGIBLE + _ALTERNATIVE + "\nSELECT * FROM alternative"

ROOM_OFFERS_SQL = _OFFERS + "\nSELECT * FROM offers"

PRICE_SQL = """(CASE WHEN {b} IS NULL OR {e} IS NULL OR {p} IS NULL THEN NULL ELSE CAST(round(CAST((
  SELECT coalesce(sum(CASE WHEN isodow(CAST(d AS DATE)) IN (6, 7) THEN {p} * 1.1 ELSE {p} END), 0)
  FROM unnest(generate_series({b}, {e} - 1, INTERVAL 1 DAY)) t(d) WHERE {e} > {b}
) AS DECIMAL(18,3)), 2) AS DECIMAL(14,2)) END)"""

_QUOTES = _OFFERS + """,
quotes AS (
  SELECT o.request_id, o.option_no, o.room_code, o.match_kind,
         """ + PRICE_SQL.format(b="q.begin_date", e="q.end_date", p="o.base_price") + """ AS total_cost
  FROM offers o JOIN requests q ON q.request_id = o.request_id
)"""

OFFER_QUOTES_SQL = _QUOTES + "\nSELECT * FROM quotes"

CHEAPEST_OFFER_SQL = _QUOTES + """
SELECT request_id, option_no, room_code, match_kind, total_cost FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY total_cost, option_no) AS rk
  FROM quotes WHERE total_cost IS NOT NULL
) WHERE rk = 1
"""

BOOKINGS_SQL = _QUOTES + """,
bookings AS (
  SELECT o.request_id,
         (SELECT max(code) FROM reservations) + row_number() OVER (ORDER BY o.request_id) AS code,
         o.room_code, q.begin_date AS check_in, q.end_date AS check_out,
         CAST(""" + PRICE_SQL.format(b="q.begin_date", e="q.end_date", p="o.base_price") + """ AS DECIMAL(12,2)) AS rate,
         q.last_name, q.first_name, q.adults, q.kids, o.room_name, o.bed_type
  FROM offers o JOIN choices c ON c.request_id = o.request_id AND c.option_no = o.option_no
  JOIN requests q ON q.request_id = o.request_id
)"""

PLANNED_BOOKINGS_SQL = BOOKINGS_SQL + "\nSELECT * FROM bookings"

BATCH_DOUBLE_BOOKINGS_SQL = BOOKINGS_SQL + """
SELECT DISTINCT a.request_id AS request_a, b.request_id AS request_b, a.room_code
FROM bookings a JOIN bookings b ON a.room_code = b.room_code AND a.request_id < b.request_id
WHERE a.check_in IS NOT NULL AND a.check_out IS NOT NULL AND b.check_in IS NOT NULL AND b.check_out IS NOT NULL
  AND (""" + _BLOCKS.format(i="a.check_in", o="a.check_out", b="b.check_in", e="b.check_out") + " OR " + _BLOCKS.format(
    i="b.check_in", o="b.check_out", b="a.check_in", e="a.check_out") + ")"

BOOKING_FUNNEL_SQL = BOOKINGS_SQL + """
SELECT q.request_id,
       coalesce((SELECT min(match_kind) FROM offers o WHERE o.request_id = q.request_id), 'none') AS offer_kind,
       CAST((SELECT count(*) FROM offers o WHERE o.request_id = q.request_id) AS INTEGER) AS offers,
       CASE WHEN q.request_id IN (SELECT request_id FROM bookings) THEN 'booked'
            WHEN q.request_id NOT IN (SELECT request_id FROM choices) THEN 'no_choice'
            WHEN (SELECT option_no FROM choices c WHERE c.request_id = q.request_id) IS NULL THEN 'declined'
            ELSE 'invalid_choice' END AS outcome
FROM requests q
"""

OCCUPIED_ALTERNATIVES_SQL = _OFFERS + """
SELECT o.request_id, o.option_no, o.room_code, CAST(count(DISTINCT v.code) AS BIGINT) AS blocking_stays
FROM offers o JOIN requests q ON q.request_id = o.request_id
JOIN reservations v ON v.room_code = o.room_code
WHERE o.match_kind = 'alternative' AND q.begin_date IS NOT NULL AND q.end_date IS NOT NULL
  AND v.check_in IS NOT NULL AND v.check_out IS NOT NULL
  AND """ + _BLOCKS.format(i="v.check_in", o="v.check_out", b="q.begin_date", e="q.end_date") + """
GROUP BY 1, 2, 3
"""

UNMET_DEMAND_BY_NIGHT_SQL = "WITH " + _EXACT + """,
w AS (
  SELECT q.request_id, CAST(d AS DATE) AS night, coalesce(q.adults, 0) + coalesce(q.kids, 0) AS g,
         q.request_id NOT IN (SELECT request_id FROM exact) AS unmet
  FROM requests q, unnest(generate_series(q.begin_date, q.end_date - 1, INTERVAL 1 DAY)) t(d)
  WHERE q.begin_date IS NOT NULL AND q.end_date IS NOT NULL AND q.begin_date < q.end_date
)
SELECT night, CAST(count(*) AS BIGINT) AS requests, CAST(sum(CASE WHEN unmet THEN 1 ELSE 0 END) AS BIGINT) AS unmet,
       CAST(sum(g) AS BIGINT) AS guests_wanted
FROM w GROUP BY night
"""
