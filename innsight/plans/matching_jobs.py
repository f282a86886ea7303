"""Request matching, pricing, search and cancellation look-ups over a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from innsight.operators import availability, bookings, cancellations, free_time, pricing, search
from innsight.sources.tables import Tables

TODAY = "2024-06-01"
SUMMER_END = "2024-08-31"


def capacity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the largest room can hold each request's party."""
    t = Tables(spark, data_dir)
    return availability.capacity_check(t.requests, t.rooms)


def stay_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays, in any room, that block each request's dates."""
    t = Tables(spark, data_dir)
    return availability.stay_conflicts(t.requests, t.reservations)


def available_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free rooms meeting each request's wishes, numbered by room code."""
    t = Tables(spark, data_dir)
    return availability.available_rooms(t.requests, t.rooms, t.reservations)


def alternative_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five rooms closest to each request's party size."""
    t = Tables(spark, data_dir)
    return availability.alternative_rooms(t.requests, t.rooms)


def room_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's offer list: exact free rooms, else alternatives."""
    t = Tables(spark, data_dir)
    return availability.room_offers(t.requests, t.rooms, t.reservations)


def stay_list_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every booked stay priced at its room's list price."""
    t = Tables(spark, data_dir)
    return pricing.stay_list_prices(t.reservations, t.rooms)


def stay_quotes_for_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rate card for 2 to 11 August 2024."""
    return pricing.rate_card(Tables(spark, data_dir).rooms, "2024-08-02", "2024-08-11")


def offer_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each offered room priced for its request's dates."""
    t = Tables(spark, data_dir)
    offers = availability.room_offers(t.requests, t.rooms, t.reservations)
    return pricing.offer_quotes(offers, t.requests)


def cheapest_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lowest-cost offer of each request."""
    return pricing.cheapest_offer(offer_quotes(spark, data_dir))


def lookup_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stay each cancellation answer refers to."""
    t = Tables(spark, data_dir)
    return cancellations.lookup_reservations(t.cancellations, t.reservations)


def cancellations_by_room(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per room, answers cancelled and aborted and the cancelled share of stays."""
    t = Tables(spark, data_dir)
    status = cancellations.cancellation_status(t.cancellations, t.reservations)
    return cancellations.cancellations_by_room(status, t.reservations)


def reservation_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays matching each search's exact dates and optional patterns."""
    t = Tables(spark, data_dir)
    return search.search_reservations(t.searches, t.reservations, t.rooms)


def search_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many reservations each search finds."""
    t = Tables(spark, data_dir)
    return search.search_hit_counts(t.searches, search.search_reservations(t.searches, t.reservations, t.rooms))


def planned_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows a booking batch over the folder's choices would add (not written)."""
    t = Tables(spark, data_dir)
    offers = availability.room_offers(t.requests, t.rooms, t.reservations, choices=t.choices)
    return bookings.book_reservations(t.reservations, t.requests, offers, t.choices)


def batch_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of bookings of one batch that take the same room for clashing dates."""
    return bookings.batch_double_bookings(planned_bookings(spark, data_dir))


def booking_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each booking request got."""
    t = Tables(spark, data_dir)
    offers = availability.room_offers(t.requests, t.rooms, t.reservations)
    booked = bookings.book_reservations(t.reservations, t.requests, offers, t.choices)
    return bookings.booking_funnel(t.requests, offers, t.choices, booked)


def occupied_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alternative offers whose room is taken for the requested dates."""
    t = Tables(spark, data_dir)
    offers = availability.room_offers(t.requests, t.rooms, t.reservations)
    return availability.occupied_alternatives(offers, t.requests, t.reservations)


def unmet_demand_by_night(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, unmet requests and guests wanted per requested night."""
    t = Tables(spark, data_dir)
    free = availability.free_matches(t.requests, availability.ranked_rooms(t.rooms), t.reservations)
    return availability.unmet_demand_by_night(t.requests, free)


def first_come_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests booked one by one in arrival order, later ones seeing earlier bookings."""
    from innsight.operators import allocation

    t = Tables(spark, data_dir)
    return allocation.first_come_allocation(t.requests, t.rooms, t.reservations)


def max_request_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Many requests placed at once into free matching rooms without clashes."""
    from innsight.operators import allocation

    t = Tables(spark, data_dir)
    return allocation.max_request_placement(t.requests, t.rooms, t.reservations)


def flexible_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest dates with a free room, for each request that has none on its own dates."""
    t = Tables(spark, data_dir)
    return free_time.flexible_dates(t.requests, t.rooms, t.reservations, TODAY)


def price_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lowest price of a free room for every summer arrival, length of stay and party size."""
    t = Tables(spark, data_dir)
    return free_time.price_calendar(t.rooms, t.reservations, TODAY, SUMMER_END)
