"""A hand-made lodging data set (seven rooms, eleven stays) with known answers.

All names and values are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from innsight import schemas

D = dt.date.fromisoformat

ROOMS = [
    ("A01", "Alder", 1, "King", 2, Decimal("100.00"), "modern"),
    ("B02", "Birch", 2, "Queen", 4, Decimal("150.00"), "rustic"),
    ("C03", "Cedar", 2, "Double", 4, Decimal("125.00"), "traditional"),
    ("D04", "Dogwood", 1, "Queen", 2, Decimal("100.15"), "modern"),
    ("E05", "Elm", 3, "Double", 6, Decimal("200.00"), "rustic"),
    ("F06", "Fir", 1, "King", 3, Decimal("175.00"), "modern"),
    ("G07", "Ginkgo", 2, "King", 4, Decimal("250.00"), "traditional"),
]

RESERVATIONS = [
    (101, "A01", D("2023-11-30"), D("2023-12-10"), Decimal("100.00"), "Ames", "Ada", 2, 0),
    (102, "A01", D("2024-01-30"), D("2024-02-03"), Decimal("100.00"), "Bell", "Bo", 1, 0),
    (103, "A01", D("2024-05-30"), D("2024-06-03"), Decimal("100.00"), "Cruz", "Cy", 2, 0),
    (104, "B02", D("2024-07-01"), D("2024-07-04"), Decimal("150.00"), "O'Dea", "Di", 2, 2),
    (105, "C03", D("2024-03-01"), D("2024-03-11"), Decimal("125.00"), "Eng", "Eli", 2, 1),
    (106, "C03", D("2024-03-05"), D("2024-03-07"), Decimal("125.00"), "Fox", "Fay", 1, 0),
    (107, "D04", D("2023-12-30"), D("2024-01-02"), Decimal("100.00"), "Gray", "Gil", 2, 0),
    (108, "D04", D("2024-05-31"), D("2024-06-01"), Decimal("100.50"), "Hale", "Hu", 1, 1),
    (109, "E05", D("2024-12-30"), D("2025-01-02"), Decimal("200.00"), "Ito", "Ira", 4, 2),
    (110, "F06", D("2024-04-10"), D("2024-04-10"), Decimal("175.00"), "Jain", "Jo", 1, 0),
    (111, "D04", D("2024-04-01"), D("2024-04-02"), Decimal("100.50"), "Kerr", "Kai", 1, 0),
]

T0 = dt.datetime(2024, 5, 28, 9, 0)

REQUESTS = [
    (1, "Lee", "Lund", "Any", "Any", D("2024-06-01"), D("2024-06-03"), 2, 0, T0),
    (2, "Max", "Moss", "any", "king", D("2024-05-31"), D("2024-06-03"), 2, 1, T0),
    (3, "Noa", "Nash", "A01", "Any", D("2024-05-31"), D("2024-06-03"), 2, 0, T0),
    (4, "Oli", "Ortiz", "Any", "Any", D("2024-08-01"), D("2024-08-02"), 4, 3, T0),
    (5, "Pat", "Park", "B02", "Any", D("2024-07-02"), D("2024-07-03"), 3, 0, T0),
    (6, "Rio", "Reed", "A01", "Queen", D("2024-08-01"), D("2024-08-02"), 1, 0, T0),
]

CHOICES = [(1, 1), (2, None), (3, 1), (5, 9), (6, 0)]

CANCELLATIONS = [(1, 102, "YES", T0), (2, 103, "y", T0), (3, 999, "yes", T0)]

SEARCHES = [
    (1, "", "", "", "", D("2024-03-01"), D("2024-03-11")),
    (2, "c%", "", "10_", "A%", D("2024-05-30"), D("2024-06-03")),
    (3, "", "Cru", "", "", D("2024-05-30"), D("2024-06-03")),
    (4, "Cy", "", "", "", None, None),
    (5, "", "O'Dea", "", "", D("2024-07-01"), D("2024-07-04")),
]


def frames(spark):
    def df(rows, schema):
        return spark.createDataFrame(rows, schema)

    return {
        "rooms": df(ROOMS, schemas.ROOMS),
        "reservations": df(RESERVATIONS, schemas.RESERVATIONS),
        "requests": df(REQUESTS, schemas.REQUESTS),
        "choices": df(CHOICES, schemas.CHOICES),
        "cancellations": df(CANCELLATIONS, schemas.CANCELLATIONS),
        "searches": df(SEARCHES, schemas.SEARCHES),
    }
