"""innsight: lodging analytics on Apache Spark.

Rooms, the stays booked in them and guest input (booking requests, room
choices, cancellation answers, reservation searches) are processed as Spark
DataFrames: occupancy and popularity, availability and offers, pricing,
batch bookings and cancellations, search, revenue reporting, data quality
checks and streaming versions of the main jobs.
"""

__all__ = ["schemas"]
