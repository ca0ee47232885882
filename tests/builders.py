"""Small typed tables built inside tests."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from posrent.sources.schemas import TABLE_SCHEMAS


def table(spark, name, rows):
    """A DataFrame of ``name``'s declared schema from dict rows (missing columns are NULL)."""
    schema = TABLE_SCHEMAS[name]
    cols = [f.name for f in schema.fields]
    data = []
    for r in rows:
        values = []
        for c in cols:
            v = r.get(c)
            if isinstance(v, (int, float)) and schema[c].dataType.typeName() == "decimal":
                v = Decimal(str(v))
            values.append(v)
        data.append(tuple(values))
    return spark.createDataFrame(data, schema)


def lease(retailer, created, status=1, amount=10, alerts=0, modified=None, disabled=None, parent="P1",
          consolidate=1, pos_count=1, reason=None):
    return {"retailer": retailer, "parent_retailer": parent, "consolidate": consolidate, "amount": amount,
            "pos_count": pos_count, "status": status, "alerts": alerts, "created_by": "seed",
            "created_at": datetime.fromisoformat(created), "modified_by": "seed" if modified else None,
            "modified_at": datetime.fromisoformat(modified) if modified else None,
            "disabled_at": datetime.fromisoformat(disabled) if disabled else None, "disabled_reason": reason}


def charges(retailer, n, status=1, start_id=1, payment_id=None, amount=10):
    return [{"charge_id": start_id + i, "retailer": retailer, "payment_id": payment_id, "amount": amount,
             "status": status, "charged_at": datetime(2025, 1, 1)} for i in range(n)]
