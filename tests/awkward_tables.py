"""Small edge-case input tables with ties, tiny amounts, nulls, duplicates and malformed text.

All data is synthetic, including the hashes, addresses and corrupted files.
"""

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

from marginbook.sources.uploads import FUNDING_FILE, TRADES_FILE, TRANSFERS_FILE

ACCOUNTS = [1] * 5 + [2, 2, 3, 4, -5, 2**62]
MARKETS = (
    ["ZORV-USD"] * 12 + ["KELM-USD"] * 5 + ["zorv-usd", "A/../B", "É‑USD ", "", None]
)
MARKETS += ['a,"b"\nc', "X" * 300]
SIZES = (
    ["1"] * 8 + ["2"] * 4 + ["0.5", "3", "1.000000005", "0.0000000001", "0", "-1", None]
)
PRICES = [
    "10",
    "10",
    "11",
    "12.12345678",
    "9.5",
    "0.00000001",
    "31337",
    "8",
    "7",
    "0",
    None,
]
FEES = ["0.1", "0.25", "-0.05", "0", "0.000000000000000001", None]
PAYMENTS = [
    "1.5",
    "-2",
    "-0.00000000005",
    "0.00000000015",
    "5e-05",
    " +2.5E+01 ",
    ".5",
    "7.",
]
PAYMENTS += ["NaN", "1,204.50", "−1", "1e25", "", None]
BAD_TIMES = [
    None,
    "",
    "n/a",
    "2023-02-30T10:00:00Z",
    "2023-05-01",
    "2023-05-01T24:00:00Z",
]
STATUSES = ["CONFIRMED", "confirmed", "PENDING", "queued", 'x,"\r\ny', None]
TEXTS = ["note", "with, comma", 'with "quotes"', "naïve ✓", "a|b", " ", None]
BOUNDARY_TIMES = [
    datetime(2022, 12, 31, 23, 58),
    datetime(2023, 3, 12, 5),
    datetime(2023, 12, 31, 23, 57),
]


class RowGenerator(random.Random):
    def number(self, choices: list) -> Decimal | None:
        text = self.choice(choices)
        return None if text is None else Decimal(text)

    def moment(self, progress: float) -> datetime:
        """Return a timestamp that mostly increases with ``progress``, often near a year boundary."""
        if self.random() < 0.5:
            return BOUNDARY_TIMES[int(progress * len(BOUNDARY_TIMES))] + timedelta(
                seconds=30 * self.randrange(12)
            )
        return datetime(2022, 10, 1) + timedelta(
            days=int(progress * 550), hours=self.randrange(3)
        )

    def time_text(self, progress: float) -> str | None:
        timestamp = self.moment(progress)
        return self.choice(
            [f"{timestamp:%Y-%m-%dT%H:%M:%S}.000Z"] * 16
            + [f" {timestamp} ", f"{timestamp}.5", self.choice(BAD_TIMES)]
            + [f"{timestamp + timedelta(hours=5, minutes=30):%Y-%m-%dT%H:%M:%S}+05:30"]
        )

    def arrival(self, progress: float) -> datetime:
        delay = timedelta(days=self.choice([0, 0, 0, 5, 6, 400]))
        return (self.moment(progress) + delay).replace(tzinfo=UTC)

    def fill(self, number: int, progress: float) -> dict:
        return {
            "fill_id": 7 * number - 100,
            "account_id": self.choice(ACCOUNTS),
            "created_at": self.time_text(progress),
            "market": self.choice(MARKETS),
            "side": self.choice(
                ["BUY", "SELL"] * 12 + ["buy", "sELL", "SELL ", "", None]
            ),
            "fill_size": self.number(SIZES),
            "price": self.number(PRICES * 2 + PRICES[:4] * 6),
            "fee": self.number(FEES),
            "liquidity": self.choice(["MAKER", "TAKER", None]),
            "order_type": self.choice(["LIMIT", "MARKET", None]),
            "received_at": self.arrival(progress),
        }

    def fills(self, count: int) -> list[dict]:
        """Generate fills, sizing about one in four to close its open position."""
        rows, positions = [], {}
        for number in range(count):
            row = self.fill(number, number / count)
            key = (row["account_id"], row["market"])
            position = positions.get(key, 0)
            if position and self.random() < 0.25:
                row.update(
                    side="SELL" if position > 0 else "BUY", fill_size=abs(position)
                )
            sign = {"buy": 1, "sell": -1}.get((row["side"] or "").lower(), 0)
            if (
                row["created_at"] not in BAD_TIMES
                and row["price"]
                and (row["fill_size"] or 0) > 0
            ):
                positions[key] = position + sign * row["fill_size"]
            rows.append(row)
        return rows

    def payment(self, number: int, progress: float) -> dict:
        return {
            "account_id": self.choice([*ACCOUNTS, 77]),
            "effective_at": self.time_text(progress),
            "market": self.choice(MARKETS),
            "payment": self.choice(PAYMENTS),
            "received_at": self.arrival(progress),
        }

    def transfer(self, number: int, progress: float) -> dict:
        amounts = ["100"] * 8 + ["99.000000000000000001", "0", "-3", None]
        types = ["DEPOSIT", "FAST_WITHDRAWAL"] * 3 + [
            "WITHDRAWAL",
            "deposit",
            "fast_withdrawal",
        ]
        wallet = self.choice(
            [f"0xw{self.randrange(60)}", "0xAB", " 0xab ", " ", "", None, None]
        )
        return {
            "transfer_id": number,
            "account_id": self.choice([*ACCOUNTS, *range(100, 112)]),
            "created_at": self.time_text(progress),
            "transfer_type": self.choice([*types, "TRANSFER_OUT", None]),
            "debit_asset": self.choice(
                ["USDC"] * 6 + ["ZORV", "KELM", "NONE", "usdc", None]
            ),
            "credit_asset": self.choice(["USDC"] * 9 + [None]),
            "debit_amount": self.number(amounts),
            "credit_amount": self.number(amounts),
            "transaction_hash": self.choice(
                [f"0x{number}", "0xaa", "0xAA", "0xaa", "", None]
            ),
            "status": self.choice(STATUSES),
            "confirmed_at": self.time_text(progress),
            "from_address": self.choice(TEXTS),
            "to_address": wallet if self.random() < 0.3 else None,
            "received_at": self.arrival(progress),
        }

    def many(self, make_row, count: int) -> list[dict]:
        return [make_row(number, number / count) for number in range(count)]

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = (
            rows + self.choices(rows, k=len(rows) // 10) + [rows[len(rows) // 2]] * 40
        )
        self.shuffle(rows)
        return rows

    def csv_text(self, header: list[str], rows: list[list]) -> str | None:
        quote_all = self.random() < 0.3

        def format_field(value: object) -> str:
            text = "" if value is None else str(value)
            needs_quotes = quote_all or "," in text or '"' in text
            return '"' + text.replace('"', '""') + '"' if needs_quotes else text

        def maybe_corrupt(line: str) -> str:
            corrupt_lines = [
                f"{line},surplus",
                f'{line}"',
                line.rpartition(",")[0],
                f"\n{line}",
                " ",
            ]
            return self.choice(corrupt_lines) if self.random() < 0.12 else line

        lines = [
            maybe_corrupt(",".join(map(format_field, row))) for row in [header, *rows]
        ]
        line_ending = self.choice(["\n", "\r\n"])
        text = (
            self.choice(["", "", "\ufeff"])
            + line_ending.join(lines)
            + self.choice(["", line_ending])
        )
        return self.choice([text] * 20 + [None, "", "\ufeff\r\n"])

    def uploads(self, count: int) -> list[dict]:
        sources = [
            (TRADES_FILE, self.with_copies(self.fills(50))),
            (FUNDING_FILE, self.many(self.payment, 20)),
            (TRANSFERS_FILE, self.many(self.transfer, 20)),
        ]
        files = []
        for file_id in range(count):
            file_spec, rows = self.choice(sources)
            header = [
                *file_spec.columns,
                *self.choice([[], [], ["note"], ["Amount", ""], ["status"]]),
            ]
            header = self.sample(header, len(header) - (self.random() < 0.2))
            columns = [file_spec.columns.get(name) for name in header]
            values = [
                [row[column] if column else self.choice(TEXTS) for column in columns]
                for row in rows[self.randrange(10) : self.choice([0, 15, 70, 70, 100])]
            ]
            files.append(
                {
                    "file_id": file_id,
                    "account_id": self.choice(ACCOUNTS),
                    "file_name": self.choice(
                        [file_spec.file_name] * 10 + [file_spec.file_name.lower()]
                    ),
                    "uploaded_at": datetime(2024, self.randint(1, 3), 1, tzinfo=UTC),
                    "content": self.csv_text(header, values),
                }
            )
        return files

    def ledger_text(self) -> str | None:
        header = self.choice(
            [["", "Ledger Date", "Pair", "Block"]] * 3
            + [["Date", "Label"], ["Ledger Date", "Note", "Date", "Date"], ["Date"]]
            + [
                ["Block", "Date"],
                ["date", "Total"],
                ["Note", "", "Date", "Block", "Block"],
            ]
        )
        count = self.choice([0, 3, 10, 60])

        def make_value(name: str, number: int, is_separator: bool) -> object:
            if name == "Block":
                return self.choice(
                    [number // 3] * 8 + [f"{number // 3}.0", 1, "x", None]
                )
            if is_separator:
                return None
            return (
                self.time_text(number / count) if "Date" in name else self.choice(TEXTS)
            )

        rows = [
            [make_value(name, i, i % 3 == 0) for name in header] for i in range(count)
        ]
        return self.csv_text(header, rows)

    def filed_text(self, name: str) -> str | None:
        """Generate a ledger or per-pair CSV with low-cardinality columns, so many records match."""
        times = [
            "2023-01-02 10:00:00",
            "2023-01-02T11:01:00+01:00",
            "2023-01-02 09:59:00",
            "?",
        ]
        amounts = ["1", "1.0", "-1", "-1e0", "-0.999999995", "0.000000015", None]
        trade_values = {
            "Pair": ["A-USDC"] * 3 + ["B"],
            "Side": ["Buy", "Sell", "Sell", "buy"],
        }
        trade_values |= {"Ledger Date": times, "Amount": amounts, "Total": amounts[:3]}
        loan_values = {
            "Date": times,
            "Received Amount": amounts[:2],
            "Received Currency": ["USDC", "A"],
        }
        loan_values |= {
            "Sent Amount": [None],
            "Sent Currency": [None],
            "Label": ["Margin Loan"],
        }
        values = (trade_values if "Trade" in name else loan_values) | {
            "": [1, 2],
            "Block": [0, 1],
        }
        header = self.sample(list(values), len(values))
        rows = [[self.choice(values[column]) for column in header] for _ in range(60)]
        return self.csv_text(header, rows)

    def request(self, number: int, progress: float) -> dict:
        dates = [
            date(2022, 1, 1),
            date(2023, 1, 1),
            date(2023, 3, 12),
            date(2023, 12, 31),
        ]
        return {
            "request_id": number,
            "account_id": self.choice(ACCOUNTS),
            "folder": self.choice(
                ["Output", "Output", "../Trade_Data", "output", None]
            ),
            "start_date": self.choice([*dates, *dates[:2], None]),
            "end_date": self.choice([*dates, *dates[2:], date(2025, 1, 1), None]),
        }


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    generator = RowGenerator(seed)
    updates = [
        {
            **row,
            "update_id": row["transfer_id"],
            "transfer_id": generator.randrange(280, 320),
        }
        for row in generator.many(generator.transfer, 80)
    ]
    locations = [
        {"account_id": account, "folder": folder, "file_name": name}
        for account in (1, 2, 3)
        for folder in ("Output", "Output/old", "../Trade_Data")
        for name in ("A.csv", "a (1).csv", "../é.csv", ".csv", "B.CSV")
    ]
    paths = ["Output/Trades.csv", "Output/USDC_Loans.csv", "Output/Crypto_Loans.csv"]
    paths += [
        "Output/Trades.csv",
        "Trade_Data/A.csv",
        "Trade_Data/B.csv",
        "Buy_Side_Data/A.csv",
    ]
    tables = {
        "fills": generator.with_copies(generator.fills(700)),
        "funding_payments": generator.with_copies(
            generator.many(generator.payment, 300)
        ),
        "transfers": generator.many(generator.transfer, 300),
        "transfer_updates": generator.with_copies(updates),
        "upload_files": generator.uploads(45),
        "ledger_files": [
            {"file_id": number, **location, "content": generator.ledger_text()}
            for number, location in enumerate(locations)
        ],
        "slice_requests": generator.many(generator.request, 50),
    }
    for number, path in enumerate(paths * 2, start=1000):
        folder, name = path.split("/")
        location = {"account_id": 100 + number % 2, "folder": folder, "file_name": name}
        file = {"file_id": number, **location, "content": generator.filed_text(path)}
        tables["ledger_files"].append(file)
        folder = generator.choice(["Trade_Data", "Buy_Side_Data", "Sell_Side_Data"])
        tables["slice_requests"].append(
            {**generator.request(number, 0), "folder": folder}
        )
    return tables
