"""Business rules and their output labels.

Rules are tried in order and the first match wins. Labels are output values
and are kept exactly as published (Vietnamese, NFC).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storeledger.functions.columns import dec_lit

# Product sales velocity labels (stalled, fast, normal, slow).
VELOCITY_STALLED = "CHẬM BÁN"
VELOCITY_FAST = "BÁN CHẠY"
VELOCITY_NORMAL = "BÌNH THƯỜNG"
VELOCITY_SLOW = "CHẬM"

# Stock status labels and their display order: out, nearly out, reorder,
# slow, dead, normal.
STOCK_OUT = "HẾT HÀNG"
STOCK_NEARLY_OUT = "SẮP HẾT"
STOCK_REORDER = "CẦN NHẬP"
STOCK_DEAD = "HÀNG CHẾT"
STOCK_SLOW = "CHẬM BÁN"
STOCK_NORMAL = "BÌNH THƯỜNG"
STOCK_STATUS_ORDER = [STOCK_OUT, STOCK_NEARLY_OUT, STOCK_REORDER, STOCK_SLOW, STOCK_DEAD, STOCK_NORMAL]

# Default labels of the product catalogue.
UNCATEGORISED = "Chưa phân loại"
UNKNOWN_BRAND = "Không rõ"
DEFAULT_UNIT = "cái"
OTHER_CATEGORY = "Khác"

# Dashboard channel labels.
CHANNEL_RETAIL_30D = "B2C lẻ"
CHANNEL_OTHER_30D = "B2B sỉ/contractor"

# RFM segments with their (r, f, m) conditions and next best action, in rule
# order. A condition is (low, high) inclusive; None means any value.
RFM_SEGMENTS = [
    ("CHAMPIONS", (5, 5), (4, 5), (4, 5), "Tri ân: voucher VIP, ưu tiên hàng mới"),
    ("LOYAL", (4, 5), (4, 5), (3, 5), "Upsell: gợi ý sản phẩm cao cấp hơn"),
    ("NEW_CUSTOMER", (5, 5), (1, 1), None, "Onboarding: hướng dẫn, mời mua lần 2"),
    ("POTENTIAL_LOYAL", (4, 5), (2, 5), (3, 5), "Khuyến khích: mua đủ N đơn được giảm"),
    ("PROMISING", (3, 5), (2, 5), (2, 5), "Cross-sell: giới thiệu sản phẩm bổ trợ"),
    ("RECENT_LOW_VALUE", (4, 5), (1, 1), (1, 1), "Educate: gợi ý sản phẩm chính của shop"),
    ("NEED_ATTENTION", (3, 3), (3, 3), (3, 3), "Re-engage: gửi voucher 5-10%"),
    ("CANT_LOSE", (1, 2), (4, 5), (4, 5), "Win-back KHẨN CẤP: gọi điện trực tiếp"),
    ("AT_RISK", (1, 2), (2, 5), (3, 5), "Win-back: voucher 10-15%, follow-up"),
    ("HIBERNATING", (1, 1), (2, 5), None, "Awake: campaign tổng + voucher mạnh"),
    ("LOST", (1, 1), (1, 1), None, "Re-acquire: chi phí thấp, list cuối"),
]
RFM_OTHERS = ("OTHERS", "Khảo sát thêm")
RFM_SEGMENT_NAMES = [s[0] for s in RFM_SEGMENTS] + [RFM_OTHERS[0]]

# Customer health labels.
HEALTH_LABELS = ["CHURNED", "AT_RISK", "WATCHING", "HEALTHY"]

# Season status labels of the seasonal index.
SEASON_LABELS = ["PEAK", "HIGH", "NORMAL", "LOW", "OFF_SEASON"]

# Forecast trust and stock alert labels.
TRUST_LABELS = ["HIGH", "MEDIUM", "LOW", "UNRELIABLE"]
ALERT_LABELS = ["OUT_OF_STOCK", "CRITICAL_LOW", "NEED_REORDER", "OVERSTOCK", "ADEQUATE"]

# Retail seasons: high-season months and the season name of each month.
HIGH_SEASON_MONTHS = [1, 2, 5, 6, 7, 11, 12]
SEASON_NAMES = {
    1: "TẾT", 2: "TẾT", 3: "BÌNH THƯỜNG", 4: "BÌNH THƯỜNG",
    5: "HÈ", 6: "HÈ", 7: "HÈ", 8: "BÌNH THƯỜNG",
    9: "TRUNG THU", 10: "BÌNH THƯỜNG", 11: "CUỐI NĂM (Sale)", 12: "CUỐI NĂM (Sale)",
}

# Month label suffixes: Tết in February, summer in June and July, year end in December.
MONTH_LABEL_SUFFIX = {2: " (Tết)", 6: " (Hè)", 7: " (Hè)", 12: " (Cuối năm)"}

ORDER_TYPES = ["retail", "wholesale", "contractor", "unknown"]
B2B_ORDER_TYPES = ["wholesale", "contractor"]
# Accepted payment labels: the spreadsheet's Vietnamese ones and the API's codes.
PAYMENT_LABELS = ["Tiền mặt", "Chuyển khoản", "Trả góp", "unknown", "cash", "card", "transfer", "voucher", "debt"]
RUN_STATUSES = ["RUNNING", "SUCCESS", "FAILED"]


def sales_velocity(days_idle: Column, avg_daily_qty: Column) -> Column:
    """Velocity label from idle days and the rounded mean daily quantity."""
    return (
        F.when(days_idle > 60, F.lit(VELOCITY_STALLED))
        .when(avg_daily_qty >= 1, F.lit(VELOCITY_FAST))
        .when(avg_daily_qty >= dec_lit("0.3", 3, 1), F.lit(VELOCITY_NORMAL))
        .otherwise(F.lit(VELOCITY_SLOW))
    )


def stock_status(on_hand: Column, days_of_stock: Column, days_idle: Column) -> Column:
    """Stock status; a comparison with NULL counts as false."""
    return (
        F.when(on_hand == 0, F.lit(STOCK_OUT))
        .when(days_of_stock < 7, F.lit(STOCK_NEARLY_OUT))
        .when(days_of_stock < 14, F.lit(STOCK_REORDER))
        .when((days_idle > 180) & (on_hand > 0), F.lit(STOCK_DEAD))
        .when((days_idle > 60) & (on_hand > 0), F.lit(STOCK_SLOW))
        .otherwise(F.lit(STOCK_NORMAL))
    )


def stock_status_rank(status: Column) -> Column:
    """Display position of a stock status (1 = out of stock)."""
    expr = F.lit(len(STOCK_STATUS_ORDER) + 1)
    for pos in range(len(STOCK_STATUS_ORDER), 0, -1):
        expr = F.when(status == STOCK_STATUS_ORDER[pos - 1], F.lit(pos)).otherwise(expr)
    return expr


def _in_range(col: Column, bounds) -> Column:
    if bounds is None:
        return F.lit(True)
    low, high = bounds
    return col.between(low, high)


def rfm_segment(r: Column, f: Column, m: Column) -> tuple[Column, Column]:
    """Segment and next best action of (r, f, m) scores; first matching rule wins."""
    segment = None
    action = None
    for name, rb, fb, mb, act in RFM_SEGMENTS:
        cond = _in_range(r, rb) & _in_range(f, fb) & _in_range(m, mb)
        segment = F.when(cond, F.lit(name)) if segment is None else segment.when(cond, F.lit(name))
        action = F.when(cond, F.lit(act)) if action is None else action.when(cond, F.lit(act))
    return segment.otherwise(F.lit(RFM_OTHERS[0])), action.otherwise(F.lit(RFM_OTHERS[1]))


def churn_probability(order_count: Column, recency: Column, interval: Column) -> Column:
    """Step function of recency; single-order customers use fixed day limits,
    others multiples of their own expected purchase interval."""
    def p(v):
        return dec_lit(v, 6, 4)

    single = (
        F.when(recency <= 30, p("0.10")).when(recency <= 60, p("0.25"))
        .when(recency <= 90, p("0.45")).when(recency <= 180, p("0.70")).otherwise(p("0.90"))
    )

    def x(k):
        return interval * dec_lit(k, 3, 1)

    repeat = (
        F.when(recency <= x("0.5"), p("0.05")).when(recency <= x("1.0"), p("0.15"))
        .when(recency <= x("1.5"), p("0.35")).when(recency <= x("2.0"), p("0.55"))
        .when(recency <= x("3.0"), p("0.75")).when(recency <= x("5.0"), p("0.90"))
        .otherwise(p("0.97"))
    )
    return F.when(order_count == 1, single).otherwise(repeat)


def health_status(churn: Column) -> Column:
    return (
        F.when(churn >= dec_lit("0.85", 3, 2), F.lit("CHURNED"))
        .when(churn >= dec_lit("0.50", 3, 2), F.lit("AT_RISK"))
        .when(churn >= dec_lit("0.25", 3, 2), F.lit("WATCHING"))
        .otherwise(F.lit("HEALTHY"))
    )


def crm_priority(is_vip: Column, health: Column, m: Column, is_new: Column) -> Column:
    return (
        F.when(is_vip & health.isin("AT_RISK", "WATCHING"), F.lit(100))
        .when(is_vip & (health == "HEALTHY"), F.lit(80))
        .when((m >= 4) & (health == "CHURNED"), F.lit(70))
        .when(is_new & (m >= 3), F.lit(65))
        .when(health == "AT_RISK", F.lit(50))
        .when(is_new, F.lit(35))
        .when(health == "HEALTHY", F.lit(30))
        .otherwise(F.lit(10))
    )


def season_status(index: Column) -> Column:
    return (
        F.when(index >= dec_lit("1.5", 3, 1), F.lit("PEAK"))
        .when(index >= dec_lit("1.2", 3, 1), F.lit("HIGH"))
        .when(index >= dec_lit("0.8", 3, 1), F.lit("NORMAL"))
        .when(index >= dec_lit("0.5", 3, 1), F.lit("LOW"))
        .otherwise(F.lit("OFF_SEASON"))
    )


def month_label(month: Column) -> Column:
    suffix = F.lit("")
    for m, text in MONTH_LABEL_SUFFIX.items():
        suffix = F.when(month == m, F.lit(text)).otherwise(suffix)
    return F.concat(F.lit("Tháng "), month.cast("string"), suffix)


def season_name(month: Column) -> Column:
    expr = F.lit("BÌNH THƯỜNG")
    for m, name in SEASON_NAMES.items():
        expr = F.when(month == m, F.lit(name)).otherwise(expr)
    return expr


def forecast_trust(mape: Column) -> Column:
    return (
        F.when(mape <= 15, F.lit("HIGH"))
        .when(mape <= 30, F.lit("MEDIUM"))
        .when(mape <= 50, F.lit("LOW"))
        .otherwise(F.lit("UNRELIABLE"))
    )


def stock_alert(stock: Column, f30: Column, f90: Column) -> Column:
    return (
        F.when((stock == 0) & (f30 > 0), F.lit("OUT_OF_STOCK"))
        .when(stock < f30 * dec_lit("0.3", 2, 1), F.lit("CRITICAL_LOW"))
        .when(stock < f30, F.lit("NEED_REORDER"))
        .when(stock > f90 * dec_lit("1.5", 2, 1), F.lit("OVERSTOCK"))
        .otherwise(F.lit("ADEQUATE"))
    )
