"""A plain-Python, day-by-day merge that the set-based jobs are checked against."""

from __future__ import annotations

from collections import Counter

TARGET_COLS = [
    "sale_id", "user_id", "user_name", "cheese_name", "cheese_type", "quantity", "sale_date",
    "utm_source", "utm_medium", "utm_campaign", "utm_term", "utm_content", "total_revenue",
]

REQUIRED = {
    "shoppers": ["user_id", "user_name", "sign_up_date", "updated_at"],
    "cheeses": ["cheese_id", "cheese_name", "cheese_type", "price", "updated_at"],
    "utms": ["utm_id", "updated_at"],
    "purchases": ["sale_id", "user_id", "cheese_id", "utm_id", "quantity", "sale_date"],
}


def day_source(day, purchases, shoppers, cheeses, utms):
    """Rows of ``day``'s merge source as dicts (inner joins, same-day dimensions)."""
    users = [u for u in shoppers if u["ds"] == day]
    prods = [c for c in cheeses if c["ds"] == day]
    tags = [m for m in utms if m["ds"] == day]
    out = []
    for s in purchases:
        if s["ds"] != day or s["sale_date"] is None or s["sale_date"].date() != day:
            continue
        for u in users:
            if s["user_id"] is None or u["user_id"] != s["user_id"]:
                continue
            for c in prods:
                if s["cheese_id"] is None or c["cheese_id"] != s["cheese_id"]:
                    continue
                for m in tags:
                    if s["utm_id"] is None or m["utm_id"] != s["utm_id"]:
                        continue
                    rev = None if c["price"] is None or s["quantity"] is None else c["price"] * float(s["quantity"])
                    out.append({
                        "sale_id": s["sale_id"], "user_id": s["user_id"], "user_name": u["user_name"],
                        "cheese_name": c["cheese_name"], "cheese_type": c["cheese_type"],
                        "quantity": s["quantity"], "sale_date": s["sale_date"],
                        "utm_source": m["utm_source"], "utm_medium": m["utm_medium"],
                        "utm_campaign": m["utm_campaign"], "utm_term": m["utm_term"],
                        "utm_content": m["utm_content"], "total_revenue": rev,
                    })
    return out


def merge_days(target, days, purchases, shoppers, cheeses, utms):
    """Merge each day in ascending order; return (final rows, skipped days)."""
    rows = [dict(r) for r in target]
    skipped = []
    tables = {"shoppers": shoppers, "cheeses": cheeses, "utms": utms, "purchases": purchases}
    for day in sorted(days):
        bad = False
        for name in ("shoppers", "cheeses", "utms"):
            if not any(r["ds"] == day for r in tables[name]):
                bad = True
        for name, cols in REQUIRED.items():
            if any(r["ds"] == day and r[c] is None for r in tables[name] for c in cols):
                bad = True
        if bad:
            skipped.append(day)
            continue
        src = day_source(day, purchases, shoppers, cheeses, utms)
        counts = Counter(r["sale_id"] for r in src)
        keys = {r["sale_id"] for r in rows}
        if any(n >= 2 and k in keys for k, n in counts.items()):
            skipped.append(day)
            continue
        by_key = {}
        for r in src:
            by_key.setdefault(r["sale_id"], []).append(r)
        new_rows = []
        for r in rows:
            if r["sale_id"] in by_key:
                for s in by_key[r["sale_id"]]:
                    new_rows.append(dict(s))
            else:
                new_rows.append(r)
        for k, srcs in by_key.items():
            if k not in keys:
                new_rows.extend(dict(s) for s in srcs)
        rows = new_rows
    return rows, skipped
