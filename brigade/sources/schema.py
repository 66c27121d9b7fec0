"""Declared schemas, keys and row rules of the domain tables.

The raw exports are read with these schemas, never inferred. Money is
``decimal(10,2)``, times are UTC microsecond timestamps and JSON documents
travel as strings.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampType()
D = T.DateType()
I = T.IntegerType()
MONEY = T.DecimalType(10, 2)
POINT = T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


KITCHEN = _struct(
    ("id", S),
    ("capacity", I),
    ("equipment", S),
    ("area_sqft", T.DecimalType(8, 2)),
    ("last_inspection_date", D),
    ("safety_rating", I),
    ("created_at", TS),
    ("updated_at", TS),
)

SCHEMAS: dict[str, T.StructType] = {
    "restaurants": _struct(
        ("id", S), ("name", S), ("location", POINT), ("type", S), ("opening_date", D), ("status", S),
        ("cuisine_type", S), ("operating_hours", S), ("contact_info", S), ("kitchens", T.ArrayType(KITCHEN)),
        ("created_at", TS), ("updated_at", TS),
    ),
    "menu_items": _struct(
        ("id", S), ("restaurant_id", S), ("name", S), ("description", S), ("category", S), ("price", MONEY),
        ("cost", MONEY), ("preparation_time", I), ("allergens", T.ArrayType(S)), ("availability", T.BooleanType()),
        ("ingredient_ids", T.ArrayType(S)), ("created_at", TS), ("updated_at", TS),
    ),
    "inventory_items": _struct(
        ("id", S), ("restaurant_id", S), ("name", S), ("category", S), ("quantity", MONEY), ("unit", S),
        ("reorder_level", MONEY), ("unit_cost", MONEY), ("supplier_info", S), ("last_restock_date", TS),
        ("expiry_date", D), ("created_at", TS), ("updated_at", TS),
    ),
    "staff": _struct(
        ("id", S), ("restaurant_id", S), ("name", S), ("role", S), ("email", S), ("phone", S), ("schedule", S),
        ("hourly_rate", MONEY), ("hire_date", D), ("created_at", TS), ("updated_at", TS),
    ),
    "driver_locations": _struct(("driver_id", S), ("location", POINT), ("status", S), ("updated_at", TS)),
    "customers": _struct(
        ("id", S), ("name", S), ("email", S), ("phone", S), ("address", S), ("preferences", S),
        ("created_at", TS), ("updated_at", TS),
    ),
    "customer_orders": _struct(
        ("id", S), ("customer_id", S), ("restaurant_id", S), ("order_time", TS), ("status", S),
        ("total_amount", MONEY), ("payment_status", S), ("payment_method", S), ("special_instructions", S),
        ("created_at", TS), ("updated_at", TS),
    ),
    "order_items": _struct(
        ("id", S), ("order_id", S), ("menu_item_id", S), ("quantity", I), ("unit_price", MONEY),
        ("special_instructions", S), ("status", S), ("created_at", TS), ("updated_at", TS),
    ),
    "deliveries": _struct(
        ("id", S), ("order_id", S), ("driver_id", S), ("status", S), ("pickup_time", TS), ("delivery_time", TS),
        ("estimated_delivery_time", TS), ("actual_delivery_time", TS), ("delivery_address", S),
        ("delivery_notes", S), ("created_at", TS), ("updated_at", TS),
    ),
    "reviews": _struct(
        ("id", S), ("order_id", S), ("rating", I), ("comments", S), ("review_date", TS), ("response", S),
        ("response_date", TS), ("created_at", TS), ("updated_at", TS),
    ),
    "expenses": _struct(
        ("id", S), ("restaurant_id", S), ("category", S), ("amount", MONEY), ("description", S), ("date", D),
        ("payment_method", S), ("receipt_url", S), ("created_at", TS), ("updated_at", TS),
    ),
    "order_requests": _struct(
        ("request_id", S), ("request_time", TS), ("kind", S), ("customer_id", S), ("restaurant_id", S),
        ("order_id", S), ("items", S), ("status", S), ("delivery_address", S), ("instructions", S),
    ),
}

TABLES = tuple(SCHEMAS)

# The key column of each table: its first column.
KEYS = {name: schema.fields[0].name for name, schema in SCHEMAS.items()}

# Recipes, driver shifts and position reports are known by two columns together.
SCHEMAS["menu_item_ingredients"] = _struct(("menu_item_id", S), ("inventory_item_id", S), ("amount", T.DecimalType(10, 4)))
SCHEMAS["driver_shifts"] = _struct(("driver_id", S), ("shift_start", TS), ("shift_end", TS))
SCHEMAS["driver_positions"] = _struct(("driver_id", S), ("recorded_at", TS), ("location", POINT), ("status", S))

# Tables whose exports may repeat a row, with their keys; rows that share a key
# are identical copies, so one copy per key is kept.
REPEATING = {name: [KEYS[name]] for name in (
    "customer_orders", "order_items", "deliveries", "reviews", "expenses", "order_requests")} | {
    "menu_item_ingredients": ["menu_item_id", "inventory_item_id"],
    "driver_shifts": ["driver_id", "shift_start"],
    "driver_positions": ["driver_id", "recorded_at"],
}

# Columns that must never be null (the declared NOT NULL columns).
NOT_NULL = {
    "restaurants": ["contact_info", "cuisine_type", "id", "kitchens", "location", "name", "opening_date",
                    "operating_hours", "type"],
    "menu_items": ["category", "cost", "id", "ingredient_ids", "name", "preparation_time", "price", "restaurant_id"],
    "inventory_items": ["category", "id", "name", "quantity", "reorder_level", "restaurant_id", "unit", "unit_cost"],
    "staff": ["email", "hire_date", "id", "name", "restaurant_id", "role"],
    "driver_locations": ["driver_id", "status"],
    "customers": ["email", "id", "name"],
    "customer_orders": ["customer_id", "id", "order_time", "payment_status", "restaurant_id", "status",
                        "total_amount"],
    "order_items": ["id", "menu_item_id", "order_id", "quantity", "status", "unit_price"],
    "deliveries": ["delivery_address", "id", "order_id", "status"],
    "reviews": ["id", "order_id", "rating", "review_date"],
    "expenses": ["amount", "category", "date", "id", "restaurant_id"],
    "order_requests": ["kind", "request_id", "request_time"],
}
KITCHEN_NOT_NULL = ["id", "capacity", "equipment", "area_sqft"]

# Maximum text lengths, by column name, wherever the column occurs.
MAX_LENGTH = {
    "name": 100,
    "email": 255,
    "phone": 20,
    "status": 20,
    "payment_status": 20,
    "unit": 20,
    "type": 50,
    "cuisine_type": 50,
    "category": 50,
    "role": 50,
    "payment_method": 50,
}

# Allowed values of the enumerated columns.
ORDER_STATUSES = ("pending", "confirmed", "preparing", "ready", "in_delivery", "delivered", "cancelled")
ALLOWED = {
    ("restaurants", "type"): ("cloud_kitchen", "restaurant", "hybrid"),
    ("restaurants", "status"): ("active", "inactive", "maintenance"),
    ("customer_orders", "status"): ORDER_STATUSES,
    ("customer_orders", "payment_status"): ("pending", "completed", "failed", "refunded"),
    ("order_items", "status"): ("pending", "preparing", "completed", "cancelled"),
    ("deliveries", "status"): ("assigned", "picked_up", "in_progress", "delivered", "failed"),
}

# Foreign keys: (child table, column, parent table). Parents are matched on id.
FOREIGN_KEYS = (
    ("menu_items", "restaurant_id", "restaurants"),
    ("inventory_items", "restaurant_id", "restaurants"),
    ("staff", "restaurant_id", "restaurants"),
    ("expenses", "restaurant_id", "restaurants"),
    ("customer_orders", "customer_id", "customers"),
    ("customer_orders", "restaurant_id", "restaurants"),
    ("order_items", "order_id", "customer_orders"),
    ("reviews", "order_id", "customer_orders"),
    ("deliveries", "order_id", "customer_orders"),
    ("order_items", "menu_item_id", "menu_items"),
)
