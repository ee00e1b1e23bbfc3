"""Shared pieces of the reference SQL (DuckDB dialect): the staging models
and marts as CTEs over views named like the stored tables. Each job whose
result plain SQL can state has its statement beside it, as a ``<NAME>_SQL``
constant in its module; the tests compare the job with it.

DuckDB turns decimal division into DOUBLE, so every rounded quotient here is
computed in exact integer arithmetic by ``_rdiv`` (half away from zero).
"""

from __future__ import annotations


def rounded_div_sql(num: str, den: str, scale: int, num_scale: int = 4, den_scale: int = 4, out: str | None = None) -> str:
    """SQL for round(num / den, scale), half away from zero, exact for
    decimal inputs with at most num_scale / den_scale fractional digits."""
    a = f"(CAST(round(({num}) * {10 ** num_scale}) AS HUGEINT) * {10 ** (den_scale + scale)})"
    b = f"(CAST(round(({den}) * {10 ** den_scale}) AS HUGEINT) * {10 ** num_scale})"
    q = f"(sign({a}) * sign({b}) * ((2 * abs({a}) + abs({b})) // (2 * abs({b}))))"
    unit = f"CAST('{10.0 ** -scale:.{scale}f}' AS DECIMAL({scale + 1},{scale}))" if scale else "1"
    expr = f"(CASE WHEN ({den}) = 0 THEN NULL ELSE CAST({q} AS DECIMAL(38,0)) * {unit} END)"
    return f"CAST({expr} AS {out})" if out else expr


STAGED_LINES = f"""
stg AS (
  SELECT *,
    CASE WHEN revenue > 0 THEN {rounded_div_sql("gross_profit * 100", "revenue", 2)} ELSE 0 END::DECIMAL(12,2) AS gross_margin_pct,
    md5(order_id || '|' || product_code) AS order_line_key
  FROM (
    SELECT order_id, product_code, coalesce(customer_id, 'UNKNOWN') AS customer_id, order_date,
      CAST(order_date AS DATE) AS order_date_day, CAST(year(order_date) AS INT) AS order_year,
      CAST(month(order_date) AS INT) AS order_month, CAST(dayofweek(order_date) AS INT) AS order_dow,
      product_name, qty_sold, selling_price, cost_price,
      CAST(coalesce(discount_amount, 0) AS DECIMAL(15,2)) AS discount_amount,
      CAST(qty_sold * selling_price - coalesce(discount_amount, 0) AS DECIMAL(20,4)) AS revenue,
      CAST(qty_sold * selling_price - coalesce(discount_amount, 0) - qty_sold * coalesce(cost_price, 0) AS DECIMAL(20,4)) AS gross_profit,
      coalesce(payment_method, 'unknown') AS payment_method, coalesce(order_type, 'retail') AS order_type,
      coalesce(source_system, 'unknown') AS source_system, staff_id, notes, ingested_at
    FROM order_lines
    WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND qty_sold > 0 AND selling_price > 0
  ) s
)"""

STAGED_PRODUCTS = f"""
sp AS (
  SELECT product_code, product_name, coalesce(category_l1, 'Chưa phân loại') AS category_l1,
    coalesce(category_l2, 'Chưa phân loại') AS category_l2, coalesce(brand, 'Không rõ') AS brand,
    coalesce(unit, 'cái') AS unit, cost_price, list_price,
    CAST(CASE WHEN list_price > 0 THEN {rounded_div_sql("(list_price - cost_price) * 100", "list_price", 2)} ELSE 0 END AS DECIMAL(12,2)) AS catalog_margin_pct,
    coalesce(is_active, true) AS is_active, supplier_code, ingested_at
  FROM product_catalog WHERE product_code IS NOT NULL
)"""

SALES_DAILY = f"""
d0 AS (
  SELECT order_date_day AS date, order_type, count(DISTINCT order_id) AS total_orders,
    count(DISTINCT customer_id) AS unique_customers, CAST(sum(qty_sold) AS DECIMAL(20,2)) AS total_qty,
    CAST(sum(revenue) AS DECIMAL(30,4)) AS total_revenue, CAST(sum(gross_profit) AS DECIMAL(30,4)) AS total_gross_profit,
    {rounded_div_sql("sum(gross_margin_pct)", "count(gross_margin_pct)", 2, 2, 0, "DECIMAL(12,2)")} AS avg_margin_pct
  FROM stg GROUP BY 1, 2
),
daily AS (
  SELECT date, CAST(year(date) AS INT) AS order_year, CAST(month(date) AS INT) AS order_month, order_type,
    total_orders, unique_customers, total_qty, total_revenue, total_gross_profit, avg_margin_pct,
    {rounded_div_sql("total_revenue", "total_orders", 0, 4, 0, "DECIMAL(30,0)")} AS avg_order_value,
    lag(total_revenue) OVER (PARTITION BY order_type ORDER BY date) AS prev_day_revenue
  FROM d0
),
sales_daily AS (
  SELECT *, CASE WHEN prev_day_revenue <> 0 THEN {rounded_div_sql("(total_revenue - prev_day_revenue) * 100", "prev_day_revenue", 2, 4, 4, "DECIMAL(20,2)")} END AS revenue_growth_pct
  FROM daily
)"""

PERF = f"""
pagg AS (
  SELECT product_code, count(DISTINCT order_id) AS total_orders, CAST(sum(qty_sold) AS DECIMAL(20,2)) AS total_qty_sold,
    CAST(sum(revenue) AS DECIMAL(30,4)) AS total_revenue, CAST(sum(gross_profit) AS DECIMAL(30,4)) AS total_gross_profit,
    {rounded_div_sql("sum(gross_margin_pct)", "count(gross_margin_pct)", 2, 2, 0, "DECIMAL(12,2)")} AS avg_margin_pct,
    min(order_date_day) AS first_sale_date, max(order_date_day) AS last_sale_date
  FROM stg WHERE order_date_day >= DATE '2025-12-31' - INTERVAL 90 DAY GROUP BY product_code
),
perf AS (
  SELECT a.product_code, p.product_name, p.category_l1, p.category_l2, p.brand, total_orders, total_qty_sold,
    total_revenue, total_gross_profit, avg_margin_pct, first_sale_date, last_sale_date,
    CAST(DATE '2025-12-31' - last_sale_date AS INT) AS days_since_last_sale,
    {rounded_div_sql("total_qty_sold", "90", 2, 2, 0, "DECIMAL(20,2)")} AS avg_daily_qty,
    CAST(rank() OVER (ORDER BY total_revenue DESC) AS INT) AS revenue_rank,
    CAST(rank() OVER (ORDER BY total_qty_sold DESC) AS INT) AS qty_rank,
    CAST(rank() OVER (ORDER BY total_gross_profit DESC) AS INT) AS profit_rank
  FROM pagg a LEFT JOIN sp p ON a.product_code = p.product_code
),
pp AS (
  SELECT *, CASE WHEN days_since_last_sale > 60 THEN 'CHẬM BÁN' WHEN avg_daily_qty >= 1 THEN 'BÁN CHẠY'
    WHEN avg_daily_qty >= 0.3 THEN 'BÌNH THƯỜNG' ELSE 'CHẬM' END AS sales_velocity FROM perf
)"""

HEALTH = f"""
snap AS (SELECT * FROM stock_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM stock_snapshots)),
vel AS (
  SELECT product_code,
    coalesce(sum(CASE WHEN order_date_day >= DATE '2025-12-31' - INTERVAL 30 DAY THEN qty_sold END), 0) AS q30,
    coalesce(sum(CASE WHEN order_date_day >= DATE '2025-12-31' - INTERVAL 90 DAY THEN qty_sold END), 0) AS q90,
    max(order_date_day) AS last_sale_date
  FROM stg GROUP BY product_code
),
h0 AS (
  SELECT s.product_code, p.product_name, p.category_l1, p.brand, s.snapshot_date, s.qty_on_hand, s.qty_reserved,
    CAST(s.qty_on_hand - coalesce(s.qty_reserved, 0) AS DECIMAL(11,2)) AS qty_available,
    {rounded_div_sql("coalesce(v.q30, 0)", "30", 6, 2, 0, "DECIMAL(20,6)")} AS avg_daily_sales_30d,
    {rounded_div_sql("coalesce(v.q90, 0)", "90", 6, 2, 0, "DECIMAL(20,6)")} AS avg_daily_sales_90d,
    v.last_sale_date,
    CAST(coalesce(DATE '2025-12-31' - v.last_sale_date, 999) AS INT) AS days_since_last_sale,
    CASE WHEN coalesce(v.q30, 0) > 0 THEN {rounded_div_sql("s.qty_on_hand * 30", "v.q30", 0, 2, 2, "DECIMAL(20,0)")} END AS days_of_stock
  FROM snap s LEFT JOIN sp p ON s.product_code = p.product_code LEFT JOIN vel v ON s.product_code = v.product_code
),
health AS (
  SELECT *, CASE WHEN qty_on_hand = 0 THEN 'HẾT HÀNG' WHEN days_of_stock < 7 THEN 'SẮP HẾT' WHEN days_of_stock < 14 THEN 'CẦN NHẬP'
      WHEN days_since_last_sale > 180 AND qty_on_hand > 0 THEN 'HÀNG CHẾT' WHEN days_since_last_sale > 60 AND qty_on_hand > 0 THEN 'CHẬM BÁN'
      ELSE 'BÌNH THƯỜNG' END AS stock_status,
    (days_of_stock < 14 OR qty_on_hand = 0) AS need_reorder
  FROM h0
)"""

CUSTOMER = f"""
cl AS (SELECT *, order_date_day >= DATE '2025-12-31' - INTERVAL 365 DAY AS cur FROM stg
       WHERE customer_id <> 'UNKNOWN' AND order_date_day >= DATE '2025-12-31' - INTERVAL 730 DAY),
act AS (
  SELECT customer_id,
    count(DISTINCT CASE WHEN cur THEN order_id END) AS order_count,
    count(DISTINCT CASE WHEN cur THEN order_date_day END) AS active_days,
    CAST(sum(CASE WHEN cur THEN qty_sold END) AS DECIMAL(20,2)) AS total_qty,
    CAST(sum(CASE WHEN cur THEN revenue END) AS DECIMAL(30,4)) AS total_revenue,
    CAST(sum(CASE WHEN cur THEN gross_profit END) AS DECIMAL(30,4)) AS total_gross_profit,
    {rounded_div_sql("sum(CASE WHEN cur THEN revenue END)", "count(CASE WHEN cur THEN revenue END)", 0, 4, 0, "DECIMAL(30,0)")} AS avg_order_value,
    CAST(round(max(CASE WHEN cur THEN revenue END), 0) AS DECIMAL(30,0)) AS max_order_value,
    min(CASE WHEN cur THEN order_date_day END) AS first_order_date, max(CASE WHEN cur THEN order_date_day END) AS last_order_date,
    count(DISTINCT CASE WHEN NOT cur THEN order_id END) AS prev_order_count,
    CAST(coalesce(sum(CASE WHEN NOT cur THEN revenue END), 0) AS DECIMAL(30,4)) AS prev_total_revenue
  FROM cl GROUP BY customer_id HAVING count(DISTINCT CASE WHEN cur THEN order_id END) > 0
),
days AS (SELECT DISTINCT customer_id, order_date_day FROM cl WHERE cur),
gaps AS (SELECT customer_id, CAST(order_date_day - lag(order_date_day) OVER (PARTITION BY customer_id ORDER BY order_date_day) AS INT) AS gap FROM days),
gapagg AS (
  SELECT customer_id,
    CASE WHEN count(gap) > 0 THEN {rounded_div_sql("sum(gap)", "count(gap)", 2, 0, 0, "DECIMAL(10,2)")} END AS avg_days_between_orders,
    CAST(round(stddev_samp(gap), 2) AS DECIMAL(10,2)) AS stddev_days_between_orders
  FROM gaps GROUP BY customer_id
),
prefs AS (
  SELECT customer_id, kind, value FROM (
    SELECT customer_id, kind, value, row_number() OVER (PARTITION BY customer_id, kind ORDER BY n DESC, value) AS rn FROM (
      SELECT customer_id, kind, value, count(*) AS n FROM (
        SELECT customer_id, 'p' AS kind, product_code AS value FROM cl WHERE cur
        UNION ALL SELECT customer_id, 't', order_type FROM cl WHERE cur
        UNION ALL SELECT customer_id, 'm', payment_method FROM cl WHERE cur
      ) u WHERE value IS NOT NULL GROUP BY 1, 2, 3
    ) c
  ) r WHERE rn = 1
),
cm AS (
  SELECT a.customer_id, CAST(DATE '2025-12-31' - a.last_order_date AS INT) AS recency_days, a.order_count, a.total_revenue,
    a.active_days, a.total_qty, a.total_gross_profit, a.avg_order_value, a.max_order_value, a.first_order_date, a.last_order_date,
    CAST(a.last_order_date - a.first_order_date + 1 AS INT) AS customer_lifetime_days,
    g.avg_days_between_orders, g.stddev_days_between_orders,
    CAST(CASE WHEN a.total_revenue > 0 THEN {rounded_div_sql("a.total_gross_profit * 100", "a.total_revenue", 2)} ELSE 0 END AS DECIMAL(12,2)) AS gross_margin_pct,
    a.prev_order_count, a.prev_total_revenue,
    CASE WHEN a.prev_total_revenue > 0 THEN {rounded_div_sql("(a.total_revenue - a.prev_total_revenue) * 100", "a.prev_total_revenue", 2, 4, 4, "DECIMAL(20,2)")} END AS revenue_yoy_pct,
    fp.value AS favorite_product, ft.value AS primary_order_type, fm.value AS primary_payment,
    CASE WHEN ft.value IN ('wholesale', 'contractor') THEN 'B2B' ELSE 'B2C' END AS customer_segment_b2b_b2c
  FROM act a LEFT JOIN gapagg g USING (customer_id)
    LEFT JOIN prefs fp ON fp.customer_id = a.customer_id AND fp.kind = 'p'
    LEFT JOIN prefs ft ON ft.customer_id = a.customer_id AND ft.kind = 't'
    LEFT JOIN prefs fm ON fm.customer_id = a.customer_id AND fm.kind = 'm'
),
sc AS (
  SELECT *, CAST(6 - ntile(5) OVER (ORDER BY recency_days, customer_id) AS INT) AS r_score,
    CAST(ntile(5) OVER (ORDER BY order_count, customer_id) AS INT) AS f_score,
    CAST(ntile(5) OVER (ORDER BY total_revenue, customer_id) AS INT) AS m_score
  FROM cm
),
seg AS (
  SELECT *, CASE
    WHEN r_score = 5 AND f_score >= 4 AND m_score >= 4 THEN 'CHAMPIONS'
    WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 3 THEN 'LOYAL'
    WHEN r_score = 5 AND f_score = 1 THEN 'NEW_CUSTOMER'
    WHEN r_score >= 4 AND f_score >= 2 AND m_score >= 3 THEN 'POTENTIAL_LOYAL'
    WHEN r_score >= 3 AND f_score >= 2 AND m_score >= 2 THEN 'PROMISING'
    WHEN r_score >= 4 AND f_score = 1 AND m_score = 1 THEN 'RECENT_LOW_VALUE'
    WHEN r_score = 3 AND f_score = 3 AND m_score = 3 THEN 'NEED_ATTENTION'
    WHEN r_score <= 2 AND f_score >= 4 AND m_score >= 4 THEN 'CANT_LOSE'
    WHEN r_score <= 2 AND f_score >= 2 AND m_score >= 3 THEN 'AT_RISK'
    WHEN r_score = 1 AND f_score >= 2 THEN 'HIBERNATING'
    WHEN r_score = 1 AND f_score = 1 THEN 'LOST'
    ELSE 'OTHERS' END AS segment
  FROM sc
),
rfm AS (
  SELECT customer_id, segment, CAST(100 * r_score + 10 * f_score + m_score AS INT) AS rfm_code, r_score, f_score, m_score,
    CAST(r_score + f_score + m_score AS INT) AS rfm_total, order_count,
    CAST(round(total_revenue, 0) AS DECIMAL(30,0)) AS total_revenue, recency_days, avg_days_between_orders,
    CAST(CASE WHEN order_count >= 2 AND avg_days_between_orders > 0 THEN {rounded_div_sql("avg_order_value * 730", "avg_days_between_orders", 0, 0, 2)}
      ELSE round(avg_order_value * 1.5, 0) END AS DECIMAL(30,0)) AS predicted_clv_2y,
    CASE segment WHEN 'CHAMPIONS' THEN 'Tri ân: voucher VIP, ưu tiên hàng mới' WHEN 'LOYAL' THEN 'Upsell: gợi ý sản phẩm cao cấp hơn'
      WHEN 'NEW_CUSTOMER' THEN 'Onboarding: hướng dẫn, mời mua lần 2' WHEN 'POTENTIAL_LOYAL' THEN 'Khuyến khích: mua đủ N đơn được giảm'
      WHEN 'PROMISING' THEN 'Cross-sell: giới thiệu sản phẩm bổ trợ' WHEN 'RECENT_LOW_VALUE' THEN 'Educate: gợi ý sản phẩm chính của shop'
      WHEN 'NEED_ATTENTION' THEN 'Re-engage: gửi voucher 5-10%' WHEN 'CANT_LOSE' THEN 'Win-back KHẨN CẤP: gọi điện trực tiếp'
      WHEN 'AT_RISK' THEN 'Win-back: voucher 10-15%, follow-up' WHEN 'HIBERNATING' THEN 'Awake: campaign tổng + voucher mạnh'
      WHEN 'LOST' THEN 'Re-acquire: chi phí thấp, list cuối' ELSE 'Khảo sát thêm' END AS next_best_action,
    (m_score >= 4 AND total_revenue >= 20000000) AS is_vip,
    segment IN ('AT_RISK', 'CANT_LOSE') AS needs_winback, segment = 'NEW_CUSTOMER' AS is_new,
    last_order_date, stddev_days_between_orders
  FROM seg
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(c.strip() for c in ctes) + "\n"


STG_COLS = ("order_id, product_code, customer_id, order_date, order_date_day, order_year, order_month, order_dow, "
            "product_name, qty_sold, selling_price, cost_price, discount_amount, revenue, gross_profit, payment_method, "
            "order_type, source_system, staff_id, notes, ingested_at, gross_margin_pct, order_line_key")


WITH_STAGED = _with(STAGED_LINES, STAGED_PRODUCTS)
WITH_SALES_DAILY = _with(STAGED_LINES, SALES_DAILY)
WITH_PRODUCT_PERFORMANCE = _with(STAGED_LINES, STAGED_PRODUCTS, PERF)
WITH_INVENTORY_HEALTH = _with(STAGED_LINES, STAGED_PRODUCTS, HEALTH)
WITH_CUSTOMER_MARTS = _with(STAGED_LINES, CUSTOMER)


def reference_statements(modules) -> dict:
    """Query name -> statement, for every ``<NAME>_SQL`` constant that sits
    beside a job function ``<name>`` in one of ``modules``."""
    out = {}
    for m in modules:
        for attr, value in vars(m).items():
            if attr.endswith("_SQL") and isinstance(value, str) and callable(getattr(m, attr[:-4].lower(), None)):
                out[attr[:-4].lower()] = value
    return out
