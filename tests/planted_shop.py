"""A synthetic shop dataset with customer preference clusters that a model can recover."""

import datetime
import random

from shelfrank.settings import SKIN_TYPES

N_TASTES = 16
PRODUCTS_PER_TASTE = 12
N_CUSTOMERS = 480
START_DATE = datetime.date(2022, 1, 1)


def generate_clustered_reviews() -> list[tuple]:
    """Generate seven reviews per customer within one product cluster, each with one skin type."""
    rng = random.Random(11)
    rows = []
    for customer in range(N_CUSTOMERS):
        cluster = customer % N_TASTES
        skin_type = (
            SKIN_TYPES[cluster % len(SKIN_TYPES)] if rng.random() < 0.9 else None
        )
        for item in rng.sample(range(PRODUCTS_PER_TASTE), 7):
            rating = rng.choice([5, 5, 5, 4, 4, 3, 2, 1])
            review_date = START_DATE + datetime.timedelta(days=rng.randrange(700))
            rows.append(
                (
                    f"c{customer}",
                    f"P{cluster}-{item}",
                    rating,
                    1.0,
                    review_date,
                    skin_type,
                    None,
                )
            )

    # Add out-of-range ratings, a product that appears only in the test split, and duplicates.
    rows += [("grumpy", f"P0-{n}", -1, 0.0, START_DATE, "Dry", None) for n in range(6)]
    rows += [("blank", "P1-1", 0, None, START_DATE, None, None)]
    rows += [("keen", "P2-2", 10, 1.0, START_DATE, "oily", None)]
    rows += [
        ("c0", "launch", 5, 1.0, START_DATE + datetime.timedelta(days=800), None, None)
    ]
    return rows + rng.sample(rows, 30)
