"""Builders for small test datasets. All customers, orders and amounts are synthetic."""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillroll.sources.schemas import INGESTED_TABLES, SCHEMAS


def _coerce_value(value, arrow_type):
    if value is None:
        return None
    if pa.types.is_decimal(arrow_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_timestamp(arrow_type):
        return datetime.fromisoformat(value)
    if isinstance(value, str) and pa.types.is_date(arrow_type):
        return date.fromisoformat(value)
    return value


def make_arrow_table(schema, rows):
    """Build an Arrow table from a Spark schema and dict rows. Dates, timestamps and decimals may be strings."""
    schema = to_arrow_schema(schema)
    typed_rows = [
        {field.name: _coerce_value(row.get(field.name), field.type) for field in schema}
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, schema)


def write_part_file(input_dir, table, rows):
    """Append one Parquet part file to a table to simulate a newly arrived batch."""
    table_dir = Path(input_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir())):05d}.parquet"
    # Streams ignore hidden files, so writing to one and renaming it prevents partial reads.
    pq.write_table(make_arrow_table(SCHEMAS[table], rows), table_dir / f".{file_name}")
    (table_dir / f".{file_name}").rename(table_dir / file_name)


def write_input(input_dir, tables):
    for table in SCHEMAS:
        write_part_file(input_dir, table, tables.get(table, []))
    return str(input_dir)


def make_order(
    order_id,
    purchased="2018-03-10 12:00",
    account="a1",
    status="delivered",
    **timestamps,
):
    return {
        "order_id": order_id,
        "customer_id": account,
        "order_status": status,
        "order_purchase_timestamp": purchased,
        "order_approved_at": timestamps.get("approved"),
        "order_delivered_carrier_date": timestamps.get("shipped"),
        "order_delivered_customer_date": timestamps.get("delivered"),
        "order_estimated_delivery_date": timestamps.get("promised"),
    }


def update(update_id, changed_at, order, received=None):
    return {
        "update_id": update_id,
        "changed_at": changed_at,
        "received_at": received or changed_at,
        **order,
    }


def make_account(
    account_id, customer_unique_id, city="porto", state="aa", zip_prefix="01000"
):
    return {
        "customer_id": account_id,
        "customer_unique_id": customer_unique_id,
        "customer_city": city,
        "customer_state": state,
        "customer_zip_code_prefix": zip_prefix,
    }


def make_product(product_id, category="toys", weight=500.0, size=(10.0, 10.0, 10.0)):
    return {
        "product_id": product_id,
        "product_category_name": category,
        "product_weight_g": weight,
        "product_length_cm": size[0],
        "product_height_cm": size[1],
        "product_width_cm": size[2],
    }


def make_item(
    order_id,
    product_id="p1",
    price="10.00",
    freight="0.00",
    seller="s1",
    line_number=1,
    shipping_deadline=None,
):
    return {
        "order_id": order_id,
        "order_item_id": line_number,
        "product_id": product_id,
        "seller_id": seller,
        "shipping_limit_date": shipping_deadline,
        "price": price,
        "freight_value": freight,
    }


def make_payment(
    order_id, value="10.00", payment_type="credit_card", installments=1, position=1
):
    return {
        "order_id": order_id,
        "payment_sequential": position,
        "payment_type": payment_type,
        "payment_installments": installments,
        "payment_value": value,
    }


def make_rate(rate_date="2018-03-10", value="1", currency="BRL"):
    return {
        "rate_date": rate_date,
        "currency_code": currency,
        "exchange_rate_to_usd": value,
    }


def make_response(
    response_id, quotes=None, base="BRL", fetched="2019-01-01", status=200, body=None
):
    if quotes is not None:
        body = json.dumps(
            {"base": base, "rates": {day: {"USD": usd} for day, usd in quotes.items()}}
        )
    return {
        "response_id": response_id,
        "fetched_at": fetched,
        "http_status": status,
        "body": body,
    }


def make_csv_lines(files):
    """Build ``csv_file_lines`` rows from ``{(target table, file name): lines after the header}``."""
    lines = [
        {
            "target_table": table,
            "file_name": file_name,
            "line_no": line_no,
            "line_text": text,
        }
        for (table, file_name), data_lines in files.items()
        for line_no, text in enumerate(["header", *data_lines], start=1)
    ]
    return [{"line_id": line_id, **line} for line_id, line in enumerate(lines)]


def csv_text(row):
    fields = ("" if value is None else str(value) for value in row.values())
    return ",".join(
        '"' + text.replace('"', '""') + '"' if {'"', ","} & set(text) else text
        for text in fields
    )


def make_valid_marketplace(*order_ids):
    """Build raw tables that pass all data quality tests and blocking checks."""
    return {
        "raw_orders": [
            make_order(order_id, "2018-03-10 12:00:00") for order_id in order_ids
        ],
        "raw_customers": [make_account("a1", "u1")],
        "raw_products": [make_product("p1")],
        "raw_order_items": [make_item(order_id) for order_id in order_ids],
        "raw_payments": [make_payment(order_id) for order_id in order_ids],
        "raw_brl_usd_exchange_rate": [make_rate()],
    }


class MessyMarketplace:
    """Generate random marketplace data with nulls, ties, duplicates, inconsistent formatting and skew on every key."""

    START = datetime(2017, 10, 1)
    DAYS = 460
    STATUSES = (
        *["delivered"] * 5,
        " Delivered ",
        "delivered\t",
        "shipped",
        "canceled",
        "UNAVAILABLE",
        "",
        None,
    )
    PAYMENT_TYPES = (
        "credit_card",
        "Credit_Card ",
        "boleto",
        "voucher",
        "debit_card",
        "not_defined",
        "pix",
        "",
        None,
    )

    def __init__(self, seed, orders=600):
        self.random = random.Random(seed)
        self.order_count = orders

    def tables(self):
        n_orders = self.order_count
        tables = {
            "raw_orders": [self._order(f"o{index}") for index in range(n_orders)],
            "raw_customers": [
                self._account(f"a{index}") for index in range(n_orders // 2)
            ],
            "raw_products": [
                self._product(f"p{index}") for index in range(n_orders // 4)
            ],
            "raw_order_items": [self._item() for _ in range(3 * n_orders)],
            "raw_payments": [self._payment() for _ in range(2 * n_orders)],
            "raw_order_updates": [self._update(index) for index in range(n_orders)],
            "raw_brl_usd_exchange_rate": [self._rate() for _ in range(3 * self.DAYS)],
            "product_category_name_translation": [
                self._translation() for _ in range(6)
            ],
            "promo_calendar": [self._event() for _ in range(12)],
        }
        tables = {name: self._with_copies(rows) for name, rows in tables.items()}
        tables["fx_rate_responses"] = [self._response(index) for index in range(40)]
        tables["csv_file_lines"] = make_csv_lines(
            {
                (name, f"{name}_{part}.csv"): [
                    self._damaged(csv_text(row)) for row in tables[name][part::2]
                ]
                for name in INGESTED_TABLES
                for part in range(2)
            }
        )
        return tables

    def _pick(self, *choices):
        return self.random.choice(choices)

    def _maybe(self, value):
        return None if self.random.random() < 0.06 else value

    def _hot_id(self, prefix, count):
        """Sample a skewed foreign key. One hot key gets a third of the samples, and some keys have no parent row."""
        return f"{prefix}{0 if self.random.random() < 1 / 3 else self.random.randrange(count + 10)}"

    def _time(self):
        day_offset = (
            14 if self.random.random() < 0.2 else self.random.randrange(self.DAYS)
        )
        return self.START + timedelta(
            days=day_offset, minutes=15 * self.random.randrange(96)
        )

    def _after(self, timestamp, max_days):
        return self._maybe(
            timestamp + timedelta(hours=self.random.randrange(-24, 24 * max_days))
        )

    def _amount(self):
        cents = self._pick(
            0, 5000, 5000, -2500, *(self.random.randrange(90000) for _ in range(6))
        )
        return self._maybe(Decimal(cents).scaleb(-2))

    def _with_copies(self, rows):
        rows = (
            rows
            + self.random.choices(rows, k=len(rows) // 20 + 1)
            + [rows[1]] * (len(rows) // 10)
        )
        self.random.shuffle(rows)
        return rows

    def _order(self, order_id):
        purchased_at = self._time()
        return make_order(
            order_id,
            self._maybe(purchased_at),
            self._maybe(self._hot_id("a", self.order_count // 2)),
            self._pick(*self.STATUSES),
            approved=self._after(purchased_at, 5),
            shipped=self._after(purchased_at, 8),
            delivered=self._after(purchased_at, 25),
            promised=self._after(purchased_at, 25),
        )

    def _account(self, account_id):
        return make_account(
            account_id,
            self._maybe(self._hot_id("u", self.order_count // 5)),
            self._pick(
                "são joão", " São João ", 'vila "nova", sul', "tab\t", "  ", None
            ),
            self._pick("aa", "aa", "AA ", "bb", "cc", None),
            self._pick("00100", "00100", "20000", None),
        )

    def _product(self, product_id):
        size = [self._maybe(self.random.randrange(60) / 2) for _ in range(3)]
        return make_product(
            product_id,
            self._pick("toys", " Toys", "books", "garden", " ", None),
            self._maybe(250.0),
            size,
        )

    def _item(self):
        return make_item(
            self._maybe(self._hot_id("o", self.order_count)),
            self._maybe(self._hot_id("p", self.order_count // 4)),
            self._amount(),
            self._amount(),
            self._maybe(self._hot_id("s", 12)),
            self._maybe(self.random.randrange(1, 4)),
            self._maybe(self._time()),
        )

    def _payment(self):
        return make_payment(
            self._maybe(self._hot_id("o", self.order_count)),
            self._amount(),
            self._pick(*self.PAYMENT_TYPES),
            self._pick(None, 0, 1, 1, 2, 3, 24, -1),
            self._maybe(self.random.randrange(1, 4)),
        )

    def _update(self, update_id):
        changed_at = self._time()
        delay = timedelta(
            seconds=self._pick(
                -0.5, 0, 3600, 3600.5, 3601, 259200.9, 259201, 40 * 86400
            )
        )
        return update(
            update_id,
            changed_at,
            self._order(self._hot_id("o", self.order_count + 50)),
            changed_at + delay,
        )

    def _rate(self):
        rate_date = self.START.date() + timedelta(
            days=self.random.randrange(3, self.DAYS - 5)
        )
        return make_rate(
            rate_date,
            self._maybe(self._pick("0.25", "0.25", "0.30555")),
            self._pick("BRL", "BRL", " brl", "EUR"),
        )

    def _translation(self):
        return {
            "product_category_name": self._pick(
                "toys", "TOYS ", "books", "unknown", None
            ),
            "product_category_name_english": self._pick("toys", "Toys", "books", None),
        }

    def _event(self):
        start = self._time().date()
        end = start + timedelta(days=self.random.randrange(-2, 9))
        return {
            "event_name": "sale",
            "start_date": self._maybe(start),
            "end_date": self._maybe(end),
        }

    def _response(self, response_id):
        quotes = {
            str(self._time().date()): self._pick(0.25, 0.312345, 0.3, 1, None, "0.4")
            for _ in range(20)
        }
        row = make_response(
            response_id,
            quotes | {"2019-02-01": 0.2, "2018-02-30": 0.2, "2018-2-3": 0.2},
            self._pick("BRL", "BRL", "BRL", " brl", "EUR", 7, None),
            self._pick("2019-01-01", "2019-01-02"),
            self._pick(*[200] * 6, 503, None),
        )
        return row | {
            "body": self._pick(
                *[row["body"]] * 8, row["body"][:-1], row["body"] + "x", "[]", None
            )
        }

    def _damaged(self, line):
        """Return a corrupted variant of the CSV line 10% of the time, otherwise the original."""
        variants = (
            line + "\r",
            "",
            "\r",
            line + ",",
            '"' + line,
            line.replace(".", ","),
            line.replace("-1", "-4"),
        )
        return self._pick(*variants) if self.random.random() < 0.1 else line
