import random

from retailscope.operators.cancellations import trace_cancellations
from retailscope.operators.clean import clean_invoice_lines
from retailscope.plans.sales import trace_cancellations_to_sales
from tests.builders import raw_frame, raw_line


def traced(spark, rows) -> list[tuple]:
    raw = raw_frame(spark, rows)
    found = [tuple(r) for r in trace_cancellations(raw, clean_invoice_lines(raw)).collect()]
    return sorted(found, key=str)


def unit_by_unit(rows) -> list[tuple]:
    """Every cancelled unit searches all units sold for the latest free one."""
    sums = {}
    for invoice, _, name, quantity, date, _, customer, *_ in rows:
        if None in (invoice, name, customer) or (quantity < 0) != invoice.startswith("C"):
            continue
        key = (str(int(float(customer))), name, invoice)
        units, first = sums.get(key, (0, date))
        sums[key] = (units + abs(quantity), min(first, date))
    free = [(date, invoice, c, name) for (c, name, invoice), (n, date) in sums.items() if invoice[0] != "C" for _ in range(n)]
    found = {}
    for (c, name, invoice), (units, date) in sorted(sums.items(), key=lambda s: (s[1][1], s[0][2])):
        for _ in range(units if invoice[0] == "C" else 0):
            unit = max((u for u in free if u[2:] == (c, name) and u[0] <= date), default=None)
            if unit:
                free.remove(unit)
            key = (c, name, invoice, unit and unit[1])
            found[key] = found.get(key, 0) + 1
    return sorted(((*key, n) for key, n in found.items()), key=str)


def test_cancelled_units_equal_a_search_unit_by_unit(spark):
    pick = random.Random(4)
    rows = []
    for i in range(500):
        back = pick.random() < 0.4
        rows.append(raw_line(
            invoice=f"{'C' if back else ''}{pick.randrange(100, 220)}", desc=pick.choice(["MUG", "mug", "CUP", None]), qty=pick.randint(1, 6) * (-1 if back else 1),
            date=f"2023-01-{pick.randint(10, 16)} 10:00:00", customer=pick.choice(["1.0", "1", "2", None]),
        ))
    found = traced(spark, rows + rows[:20])
    assert found == unit_by_unit(rows + rows[:20])
    assert any(r[3] is None for r in found) and any(r[3] for r in found)


def test_unreadable_cancellations_are_left_out(spark):
    rows = [raw_line(invoice="1", qty=5), raw_line(invoice="C2", qty=-2, date="soon"), raw_line(invoice="C3", qty=-2, date=None), raw_line(invoice="C4", qty=2)]
    assert traced(spark, rows) == []
    assert traced(spark, [*rows, raw_line(invoice="C5", qty=-7)]) == [("12345", "MUG", "C5", "1", 5), ("12345", "MUG", "C5", None, 2)]
    assert traced(spark, []) == []


def test_every_cancelled_unit_of_the_tables_is_traced_once(spark, data_root):
    found = trace_cancellations_to_sales(spark, f"{data_root}/sf0.001")
    assert found.count() == found.select("customer_id", "description", "cancelled_by", "sale_invoice").distinct().count() > 0
