"""Small hand-built inputs with known answers (every value is made up for
the tests)."""

from __future__ import annotations

import datetime as dt

from churnlens.sources.tables import CUSTOMERS_SCHEMA, USAGE_SCHEMA

D = dt.date

# customerid, signup_date, channel, first_subscription_date, cancel_date
EDGE_CUSTOMERS = [
    (1, D(2024, 1, 1), "PPC", D(2024, 1, 1), None),             # same-day conversion
    (2, D(2024, 1, 1), " ppc ", D(2024, 1, 11), D(2024, 2, 10)),  # padding; cancels on day 30
    (3, D(2024, 1, 1), "SEO", D(2024, 1, 21), D(2024, 2, 21)),    # cancels on day 31
    (4, D(2024, 1, 5), None, None, None),                        # NULL channel; never converts
    (5, D(2024, 1, 10), "  ", D(2024, 1, 5), None),              # blank channel; subscribes before signup
    (6, D(2024, 1, 1), "Direct", D(2024, 1, 31), D(2024, 1, 15)),  # cancels before subscribing
    (7, None, "Sales", D(2024, 2, 1), None),                     # missing signup date
    (8, D(2024, 1, 1), "Other", None, D(2024, 3, 1)),            # cancels without subscribing
    (9, D(2024, 1, 1), "SEO", D(2024, 1, 6), None),              # subscriber with no usage
]

# CUSTOMERID, action_type_id, total_usage
EDGE_USAGE = [
    (1, 1, 10), (1, 3, 5), (1, 3, -5),
    (2, 1, 4), (2, 3, 0),
    (3, 1, 7), (3, 3, 20),
    (4, 2, None),
    (5, 1, 9), (5, 3, 9), (6, 2, 50),
    (7, 3, -2), (8, 2, 2),
    (99, 1, 1), (None, 1, 3),
]


def edge_tables(spark):
    return (spark.createDataFrame(EDGE_CUSTOMERS, CUSTOMERS_SCHEMA),
            spark.createDataFrame(EDGE_USAGE, USAGE_SCHEMA))
