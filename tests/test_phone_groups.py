"""Groups of customers who share phone numbers against a plain walk over the links."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from comptoir.operators import components
from comptoir.plans import phones
from comptoir.sources.tables import read_table

from .conftest import tables_dir


def plain_groups(contacts):
    """customerid, group_id and group_size of (customerid, number) rows."""
    customers, numbers = defaultdict(set), defaultdict(set)
    for customer, number in contacts:
        number = (number or "").strip("".join(map(chr, range(33))))
        customers[customer]
        if re.fullmatch("0[0-9]{9}", number):
            customers[customer].add(number)
            numbers[number].add(customer)
    group = {}
    for first in sorted(customers):
        todo = [first] if first not in group else []
        while todo:
            customer = todo.pop()
            if customer not in group:
                group[customer] = first
                todo += [c for n in customers[customer] for c in numbers[n]]
    sizes = Counter(group.values())
    return sorted((c, g, sizes[g]) for c, g in group.items())


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_groups_of_the_contacts(spark, tables):
    contacts = read_table(spark, tables_dir(tables), "phone_contacts").select("customerid", "phones_numbers").collect()
    found = phones.customer_phone_groups(spark, tables_dir(tables))
    assert found.columns == ["customerid", "group_id", "group_size"]
    assert sorted(map(tuple, found.collect())) == plain_groups(map(tuple, contacts))


def test_long_chains_and_hot_numbers(spark, monkeypatch):
    """Made-up contacts: a chain of customers, each sharing a number with the next, and a number that many share."""
    monkeypatch.setattr(components, "TASK_LINKS", 20)
    chain = [(c, f" 01{n:08d}\t") for c in range(60) for n in (c, c + 1)]
    hot = [(c, "0600000000") for c in range(100, 180)] + [(5000, "0600000000 1"), (5001, None), (5001, None)]
    found = phones.group_by_phone(spark.createDataFrame(chain + hot, "customerid long, phones_numbers string"))
    assert sorted(map(tuple, found.collect())) == plain_groups(chain + hot)
