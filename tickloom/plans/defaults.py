"""Default job parameters for the built-in queries."""

import datetime as dt

# Snapshot date and lookback period, in calendar days.
SNAPSHOT_DATE = dt.date(2015, 1, 2)
LOOKBACK_DAYS = 90
LOOKBACK_START = SNAPSHOT_DATE - dt.timedelta(days=LOOKBACK_DAYS)

# Country and date range of the volume study. The range ends at midnight UTC.
HOME_MARKET = "usa"
STUDY_START = dt.date(2000, 1, 1)
STUDY_END = dt.date(2005, 12, 31)

# Curve and maturity (in days) used as the proxy for the risk-free rate.
RISK_FREE_CURVE = "usa.base"
RISK_FREE_MATURITY = 30

# Start dates of the models' test periods, which are held out from training.
DIRECTION_TEST_START = dt.date(2004, 1, 1)
FORECAST_TEST_START = dt.date(2014, 7, 1)
