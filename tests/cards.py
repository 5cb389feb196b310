"""Card transactions, made up for the tests, in which each alert rule fires once."""

from datetime import datetime, timedelta


def card_days() -> list[list[tuple]]:
    """A quiet day, then one with a risky place, a large amount, a busy hour and a new category.

    Columns as in the card transaction feed.
    """
    first, second = datetime(2025, 1, 1), datetime(2025, 1, 2)

    def row(name, customer, time, amount=10.0, category="food", location="Calm", fraud=0):
        return (name, customer, time, amount, category, "purchase", location, "app", fraud, "none")

    quiet = [
        row(f"a{i}", f"C{i % 60}", first + timedelta(minutes=7 * i), 9.0 + i % 3, location="Risky" if i % 2 else "Calm", fraud=int(i % 10 == 1))
        for i in range(202)
    ]
    busy = [row(f"b{i}", "C3", second + timedelta(hours=5, minutes=i)) for i in range(11)]
    calm = [row(f"c{i}", "C5", second + timedelta(hours=6, minutes=i)) for i in range(10)]
    return [
        quiet,
        [
            *busy,
            *calm,
            row("risky", "C1", second + timedelta(hours=1), location="Risky"),
            row("large", "C2", second + timedelta(hours=2), amount=500.0),
            row("new", "C4", second + timedelta(hours=3), category="travel"),
            row("nulls", None, second + timedelta(hours=4), amount=None, category=None, location=None, fraud=None),
        ],
    ]
