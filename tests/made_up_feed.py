"""A made-up sales service for tests: fixed pages served by a fetch function that
runs inside the Python workers."""

import json

PAGES = {
    ("s", "2024-01-01", 1): (200, json.dumps([{"client": "c", "purchase_date": "2024-01-01",
                                                "product": "p", "price": 3}])),
    ("s", "2024-01-01", 2): (200, "[]"),
}


def fetcher(options):
    return lambda shop, day, page: PAGES.get((shop, day, page), (404, "{}"))
