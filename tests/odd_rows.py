"""Generate a small portfolio in which nearly every row has a data quality issue.

All names, ids and malformed values are synthetic. The data is skewed: one campaign, one brand and
one group of duplicates each account for a large share of their table.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone

from sponsorlens.sources.schemas import METRIC_COLUMNS

_MISSING_VALUES = [None, "", "NA", "#N/A N/A", "null"]
_NAMES = [
    "Acme",
    "acme",
    "Acme ",
    'The "Best", Ltd.',
    "Two\nLines",
    "back\\slash\\",
    "星雲 🎉",
    "#1",
]
_CITIES = [
    "new town",
    "NEW TOWN",
    " l'été-sur-mer ",
    "sector 9b",
    "ТАРВЕЛЬСК",
    "NAN",
    " ",
]
_BAD_DATES = [
    "2023-02-30",
    "9999-12-31",
    "1677-09-21",
    "2024-03",
    "2024-3-5",
    " 2024-03-05",
    "tbd",
]
_EDGE_CASE_NUMBERS = [
    "12.5",
    "-2.5",
    " 7 ",
    "1.20E+03",
    "+3",
    ".5",
    "5.",
    "1,200",
    "inf",
    " ",
    "7\t",
    "1e30",
]
_BUDGETS = [None, 0, -40, 0.01, 100, 100, 100, 250.5, 1000, 5000]


def tables(seed: int = 11) -> dict[str, list[dict]]:
    """Generate rows for every raw table, keyed by table name."""
    generator = _RandomRowGenerator(seed)
    performance = [generator.measurement(f"P{i}") for i in range(500)]
    return {
        "brands": generator.with_copies([generator.brand(i) for i in range(14)]),
        "influencers": generator.with_copies(
            [generator.influencer(i) for i in range(25)]
        ),
        "campaigns": generator.with_copies([generator.campaign(i) for i in range(70)]),
        "performance": generator.with_copies(performance + [performance[3]] * 250),
        "payments": generator.with_copies([generator.payment(i) for i in range(90)]),
        "performance_updates": generator.with_copies(
            [generator.update(i) for i in range(160)]
        ),
        "performance_lines": [generator.line(i) for i in range(120)],
    }


class _RandomRowGenerator(random.Random):
    def text(self, choices: list) -> str | None:
        return self.choice(_MISSING_VALUES if self.random() < 0.1 else choices)

    def parent(self, prefix: str, num_parents: int) -> str | None:
        """Return a foreign key: the first id a third of the time, sometimes missing or orphaned."""
        if self.random() < 1 / 3:
            return f"{prefix}0"
        return self.text([f"{prefix}{i}" for i in range(num_parents + 2)])

    def day(self) -> str | None:
        if self.random() < 0.08:
            return self.text(_BAD_DATES)
        offset = self.choice([0, 0, 0, 70, 370]) + self.randrange(20)
        return (date(2023, 12, 20) + timedelta(offset)).isoformat()

    def number(self, max_value: int, places: int = 0) -> str | None:
        if self.random() < 0.2:
            return self.text(_EDGE_CASE_NUMBERS)
        return f"{self.choice([0, 1, 1, 1, 1, -0.1]) * self.uniform(0, max_value):.{places}f}"

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.sample(rows, len(rows) // 7)
        return self.sample(rows, len(rows))

    def brand(self, index: int) -> dict:
        return {
            "brand_id": f"B{index}",
            "brand_name": self.text(_NAMES),
            "industry": self.text(["SaaS", "saas", " Toys", "ÉPICERIE FINE"]),
            "city": self.text(_CITIES),
            "contact_email": self.text(["someone@example.com"]),
            "onboard_date": self.day(),
        }

    def influencer(self, index: int) -> dict:
        return {
            "influencer_id": f"I{index}",
            "influencer_name": self.text(_NAMES),
            "platform": self.text(["Clips", "Clips", "clips", "Posts"]),
            "category": self.text(["Cooking", "Gaming", "Music"]),
            "followers_count": self.choice([None, 0, 800, 45_000, 2**31 - 1]),
            "city": self.text(_CITIES),
            "engagement_rate": self.choice(
                ["8", self.number(12, 3), self.number(12, 2)]
            ),
        }

    def campaign(self, index: int) -> dict:
        return {
            "campaign_id": {68: "NA", 69: ""}.get(index, f"C{index}"),
            "brand_id": self.parent("B", 14) if index else "B0",
            "influencer_id": self.parent("I", 25) if index else "I1",
            "campaign_type": self.text(["Reel", "reel", "Reel ", "Story", "  "]),
            "campaign_start_date": self.day(),
            "campaign_end_date": self.day(),
            "campaign_budget": self.choice(_BUDGETS) if index else 900,
            "campaign_status": self.text(
                ["Active", "Paused", "PAUSED", "Paused ", "cancelled"]
            ),
        }

    def measurement(self, performance_id: str) -> dict:
        metrics = {name: self.number(400) for name in METRIC_COLUMNS}
        if self.random() < 0.01:
            metrics |= dict.fromkeys(["impressions", "likes", "shares"], "2147483647")
        return {
            "performance_id": performance_id,
            "campaign_id": self.parent("C", 68),
            "date": self.day(),
            **metrics,
            "revenue_generated": self.number(300, self.choice([2, 3])),
        }

    def payment(self, index: int) -> dict:
        return {
            "payment_id": f"Y{index}",
            "campaign_id": self.parent("C", 68),
            "payment_date": self.day(),
            "payment_mode": self.text(["Card", "card "]),
            "payment_status": self.text(
                ["paid", "PAID", "paid ", "pending", "NAN", "ON HOLD"]
            ),
            "amount_paid": self.choice(["100", self.number(200, 2)]),
        }

    def update(self, index: int) -> dict:
        reported_at = datetime(2024, 1, 5, 23, 30, tzinfo=timezone.utc) + timedelta(
            self.randrange(6) / 2
        )
        metadata = {
            "update_id": index,
            "reported_at": None if self.random() < 0.15 else reported_at,
        }
        return metadata | self.measurement(f"P{self.randrange(460, 520)}")

    def line(self, index: int) -> dict:
        values = self.measurement(self.text([f"L{self.randrange(70)}"])).values()
        fields = [
            f'"{value or ""}"' if self.random() < 0.3 else value or ""
            for value in values
        ]
        csv_line = ",".join(fields)
        malformed_lines = [
            "",
            csv_line[: self.randrange(len(csv_line))],
            csv_line + ",",
            csv_line.replace(",", ',"', 1),
        ]
        text = self.choice(malformed_lines) if self.random() < 0.3 else csv_line
        return {
            "file_name": f"{index // 40}.csv",
            "line_no": index % 40 + 1,
            "line_text": text,
        }
