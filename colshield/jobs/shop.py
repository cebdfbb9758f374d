"""Shop table definitions: primary keys, sensitive columns and input file schemas."""

from colshield.spec import TableSpec

CUSTOMERS = TableSpec("tb_customer", ("customer_id",), ("phone", "email", "address"))
ORDERS = TableSpec("tb_order", ("order_id",), ("recipient_name", "recipient_phone"))
ORDER_ITEMS = TableSpec("tb_order_item", ("order_id", "product_id"), ("price",))
TABLES = (CUSTOMERS, ORDERS, ORDER_ITEMS)
TABLE_NAMES = tuple(spec.name for spec in TABLES)

# The contacts table is encrypted by a newer job and is not listed in the control table.
CONTACTS = TableSpec("tb_contact", ("contact_id",), ("phone", "email", "address"))

# Change feed with the full row of each order inserted or updated after the export.
ORDER_FEED = TableSpec("order_feed", ORDERS.keys, ORDERS.targets)
ORDER_FEED_SCHEMA = (
    "change_id bigint, captured_at timestamp_ntz, order_id bigint, customer_id bigint, order_date date, "
    "recipient_name string, recipient_phone string, delivery_address string, total_amount decimal(10,2), "
    "status string, created_at timestamp_ntz, updated_at timestamp_ntz"
)

# Foreign keys as (child, parent) pairs. The child's columns have the same names as the parent's primary key.
FOREIGN_KEYS = ((ORDERS, CUSTOMERS), (ORDER_ITEMS, ORDERS), (ORDER_FEED, CUSTOMERS))

# Row-level corrections, identified by primary key, for any of the three tables in TABLES.
PATCHES = "row_patch"
PATCH_KEYS = ("customer_id", "order_id", "product_id")
PATCH_SCHEMA = (
    "patch_id bigint, table_name string, customer_id bigint, order_id bigint, product_id bigint, "
    "column_updates array<struct<column_name: string, new_value: string>>, issued_at timestamp_ntz"
)

# Non-secret encryption keys for trying out the jobs on the sample data. The CLI never falls back to them.
SAMPLE_KEY = b"0123456789abcdef"
NEXT_SAMPLE_KEY = b"fedcba9876543210"
SAMPLE_KEYS = (SAMPLE_KEY, NEXT_SAMPLE_KEY)
