"""Generate random synthetic logs that oversample the edge cases found in real logs.

Values have low cardinality, and timestamps cluster within seconds of a few times per day. This produces
tied versions, ids reused across stores, shared carts, and rows on both boundaries of a one-month window.
"""

from __future__ import annotations

import random
from datetime import date, datetime, time, timedelta

from shelfwatch.config import Run
from shelfwatch.sources.schemas import LOG_TABLES
from tests.logs import USER_EMAIL, LogsBuilder

RUN = Run(date(2024, 11, 5), history_months=1)

_USERS = [USER_EMAIL] * 8 + ["Ion Pop", "hh01", None, "BBDExpired", "BBDStockZero"]
_CHANGED_BY_USERS = [*_USERS, "BBD_RULE_REFRESH", "MMS_FEED", "missing_bbd_job"]
_HANDLED_BY_USERS = [USER_EMAIL] * 4 + [
    None,
    None,
    "BBDEXPIRED",
    "BBDZEROSTOCK",
    "placeholder_for_future_to_be_filled",
]
_SOURCES = ["BbdCheck"] * 5 + ["Scanner", "GoodsReceipt", "MMSSTORE", "MARKDOWN", None]
_QUANTITIES = [4, 4, 4, 2.5, 1.005, 0, None, -1]
_STOCK_LEVELS = [20, 20, 20, 8, 4, 1.005, 0.101, 0.1, 0, -2, None]
_OFFSETS = [0, 0, 0, 0.9, -0.9, 1, -1, 1.999, 2, -2, 1800, 1800.001]


class _RandomLogGenerator:
    def __init__(self, seed: int, articles: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.articles = articles
        self.logs = LogsBuilder(
            {"RO": "Europe/Bucharest", "PT": "Atlantic/Reykjavik", "FR": "Europe/Paris"}
        )
        self.sent = 0

    def item(self) -> dict:
        article = self.random.randrange(self.articles)
        return {
            "country_code": self.pick(["PT"] * 6 + ["RO"] * 3 + ["DE"]),
            "store_no": self.pick([1, 11]),
            "article_no": article,
            "bundle_no": self.pick([1, 1, 1, 11]),
            "sub_article_no": 5_000_000_000 + article + self.pick([0, 0, 0, 0, 1]),
        }

    def day(self) -> date:
        return RUN.first_day + timedelta(days=self.random.randint(-5, 31))

    def instant(self, day: date) -> datetime:
        return self.near(
            datetime.combine(min(day, RUN.run_date), time(self.pick([0, 8, 10, 22])))
        )

    def near(self, at: datetime) -> datetime:
        return at + timedelta(seconds=self.pick(_OFFSETS))

    def later(self, at: datetime) -> datetime:
        return self.pick(
            [
                at,
                self.near(at),
                *(self.instant(at.date() + timedelta(days=n)) for n in (0, 1, 2, 6)),
            ]
        )

    def delivery(self, at: datetime) -> dict:
        """Generate a row's partition and ingestion times. Only exact duplicates share an ingestion time."""
        self.sent += 1
        arrival_date = min(
            at.date() + timedelta(days=self.pick([0] * 12 + [-1, 1, 3, 20])),
            RUN.run_date,
        )
        ingested_at = datetime.combine(
            arrival_date, time(self.random.randrange(24))
        ) + timedelta(milliseconds=self.sent)
        return {"partition_time": arrival_date, "ingested_at": ingested_at}

    def blurred(self, values: dict, *nullable_columns: str) -> dict:
        return values | {
            name: None for name in nullable_columns if self.random.random() < 0.04
        }

    def lot(self, lot_index: int) -> None:
        created_at = self.instant(self.day())
        best_before = created_at.date() + timedelta(days=self.random.randint(-1, 7))
        task_id = f"t{lot_index - self.pick([0, 0, 0, 1])}"
        lot = self.item() | {
            "best_before": best_before,
            "created_at": created_at,
            "sales_line": "SHOP",
        }
        at = created_at
        for version in range(self.pick([1, 1, 2, 3])):
            changes = {
                "rule_id": self.pick(
                    ["fresh"] * 4 + ["twice", "twice", "same-day", "blank", "unknown"]
                ),
                "best_before": best_before + timedelta(days=self.pick([0] * 7 + [9])),
                "is_deleted": self.pick([True] * (5 if version else 1) + [False] * 5),
                "lot_no": self.pick(
                    [None, None, "", f"l{lot_index // 3}", f" L{lot_index // 2} ", "é"]
                ),
                "quantity": self.pick(_QUANTITIES),
                "date_source": self.pick(_SOURCES),
                "created_by": self.pick(_CHANGED_BY_USERS),
                "changed_by": self.pick(_CHANGED_BY_USERS),
            }
            nullable_columns = (
                "sub_article_no",
                "best_before",
                "created_at",
                "sales_line",
                "is_deleted",
                "rule_id",
            )
            self.logs.task(
                task_id,
                at,
                **self.blurred(lot | changes, *nullable_columns),
                **self.delivery(at),
            )
            if self.random.random() < 0.5:
                self.report(
                    lot,
                    self.near(at),
                    "NO" if version else self.pick(["YES", "YES", "YES", "NO"]),
                )
            at = self.later(at)
        scenario = self.pick(
            ["own check"] * 5 + ["other cart"] * 2 + ["no check"] * 2 + ["lapsed"]
        )
        if scenario == "own check":
            self.check(
                task_id,
                lot,
                self.instant(best_before - timedelta(days=self.random.randint(-3, 4))),
            )
        elif scenario == "lapsed":
            at = self.instant(best_before + timedelta(days=self.pick([0, 1])))
            self.logs.check(
                task_id,
                at,
                "DONE",
                0,
                **lot,
                created_by="BBDExpired",
                **self.delivery(at),
            )
        elif scenario == "other cart":
            self.logs.task(
                task_id,
                at,
                **lot,
                is_deleted=True,
                changed_by=self.pick(_USERS),
                **self.delivery(at),
            )
            self.check(
                f"c{lot_index}",
                lot,
                self.pick([self.near(created_at), created_at - timedelta(hours=8)]),
            )

    def check(self, check_id: str, lot: dict, at: datetime) -> None:
        carted = [("OPEN", self.pick(_QUANTITIES))]
        absent = [("DONE", 0)]
        actioned = [("DONE", self.pick(_QUANTITIES))]
        transitions = self.pick(
            [carted + actioned] * 4
            + [carted, absent, absent, actioned, carted + absent, absent + carted]
        )
        for status, quantity in transitions + self.pick(
            [[], [], [], carted, actioned, [(None, 1)], [("VOID", 0)]]
        ):
            audit_fields = {
                "created_by": self.pick(_USERS),
                "check_user": self.pick(_HANDLED_BY_USERS),
                "created_at": at,
            }
            values = self.blurred(
                lot | audit_fields,
                "sub_article_no",
                "best_before",
                "created_at",
                "sales_line",
            )
            self.logs.check(
                check_id, at, status, quantity, **values, **self.delivery(at)
            )
            at = self.later(at)
        for _ in range(self.pick([0, 1, 2, 4])):
            outcome = {
                "status": self.pick(
                    ["DONE"] * 5 + ["OPEN", "PROCESSING", "ERROR", None]
                ),
                "quantity": self.pick(_QUANTITIES),
                "store_no": self.pick([lot["store_no"]] * 4 + [11]),
            }
            action = self.pick(["DONATE", "WRITE_OFF", "WRITE_OFF", None])
            self.logs.result(
                check_id, self.near(at), action, **lot | outcome, **self.delivery(at)
            )

    def report(self, item: dict, at: datetime, has_bbd: str | None) -> None:
        values = {
            "missing_date": at.date() + timedelta(days=self.pick([0] * 7 + [1])),
            "created_at": self.pick(
                [at] * 8 + [at - timedelta(days=1), datetime(2022, 12, 31), None]
            ),
            "rule_id": self.pick(["fresh"] * 6 + ["twice", "twice", "unknown"]),
            "department_no": self.pick([7, 140, None]),
            "created_by": self.pick(_USERS),
            "changed_by": self.pick(_CHANGED_BY_USERS),
        }
        self.logs.report(at, has_bbd, **item | values, **self.delivery(at))

    def booking(self) -> None:
        at = self.instant(self.day())
        item = self.item() | {
            "data_group": self.pick(["SYST"] * 6 + ["MADO", "MADO", "syst"])
        }
        for _ in range(self.pick([1, 1, 2])):
            processed_at = at + timedelta(
                hours=self.pick([0, 0, 0, -1, 2, 24, 24.001, 70])
            )
            self.logs.stock(
                at,
                self.pick(_STOCK_LEVELS),
                **item,
                processed_at=processed_at,
                **self.delivery(at),
            )

    def dimensions(self, country: str) -> None:
        logs = self.logs
        midpoint = RUN.first_day + timedelta(days=15)
        logs.rule(3, country_code=country, active_to=midpoint, main_group_no=70)
        logs.rule(4, country_code=country, active_from=midpoint, main_group_no=71)
        logs.rule(9, country_code=country, is_active=False)
        for grace_days, store in [(2, None), (2, None), (6, 11)]:
            logs.rule(
                grace_days,
                country_code=country,
                rule_id="twice",
                store_no=store,
                department_no=store,
            )
        logs.rule(0, country_code=country, rule_id="same-day")
        logs.rule(None, country_code=country, rule_id="blank")
        for article in range(1, self.articles):
            logs.add(
                "articles",
                country_code=country,
                article_no=article,
                article_name=f' Cheese "{article}"\n',
            )
        for department, description in [
            (7, "7. Fish"),
            (7, "7. Dairy. Eggs"),
            (140, "Bakery"),
        ]:
            logs.add(
                "departments",
                country_code=country,
                department_no=department,
                department_desc=description,
            )
        for description in ["Riverside", "Riverside", "Old Town", None]:
            logs.add(
                "store_labels", country_code=country, store_no=1, store_desc=description
            )
        for start_offset, end_offset in [(0, 1), (1, 2), (3, 3), (8, 6), (9, None)]:
            start_date, end_date = (
                None if days is None else midpoint + timedelta(days=days)
                for days in (start_offset, end_offset)
            )
            logs.add(
                "store_closures",
                country_code=country,
                store_no=1,
                start_date=start_date,
                end_date=end_date,
            )


def generate_random_logs(
    seed: int, num_lots: int = 500, articles: int = 4
) -> LogsBuilder:
    """Generate logs for :data:`RUN`, whose window spans the end of daylight saving time. France has no log rows."""
    generator = _RandomLogGenerator(seed, articles)
    for country in ("RO", "PT", "DE"):
        generator.dimensions(country)
    for lot_index in range(num_lots):
        generator.lot(lot_index)
        generator.booking()
        generator.booking()
        generator.report(
            generator.item(),
            generator.instant(generator.day()),
            generator.pick(["NO"] * 6 + ["YES", "no", None]),
        )
    rows = generator.logs.rows
    for name in LOG_TABLES:
        rows[name] += generator.random.sample(rows[name], len(rows[name]) // 15)
        generator.random.shuffle(rows[name])
    rows["calendar_days"].remove({"calendar_date": RUN.first_day + timedelta(days=9)})
    return generator.logs
