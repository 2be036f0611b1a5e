"""Default run parameters of the jobs when called with only a data folder.

The archive's fetch days start on 2026-03-01 and the stored forecasts were last
loaded on 2026-02-28; the default run day is a few days into the archive, so a
run both drops past days and overlaps stored dates.
"""

import datetime as dt

COUNTRY = "Morocco"
MIN_POPULATION = 80000
AS_OF = dt.date(2026, 3, 4)
RUN_TS = dt.datetime(2026, 3, 4, 6, 0, 0)
RUN_TS_REPLAY = dt.datetime(2026, 3, 4, 9, 30, 0)
RUN_TIME_OF_DAY = dt.time(6, 0, 0)

# Default dashboard selection: every name, February and March, levels above Faible.
VIEW_CITIES = None
VIEW_DATE_FROM = dt.date(2026, 2, 1)
VIEW_DATE_TO = dt.date(2026, 3, 31)
VIEW_LEVELS = ("Modere", "Eleve", "Critique")

# Localities are rated from this day on; disruption odds learn from what was known before the cutoff.
OUTLOOK_FROM = dt.date(2026, 3, 1)
LEARN_UNTIL = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)

# Days of the incremental daily runs; one day is left out, as when a run fails to start.
INCREMENTAL_DAYS = (dt.date(2026, 5, 1), dt.date(2026, 5, 2), dt.date(2026, 5, 4))
