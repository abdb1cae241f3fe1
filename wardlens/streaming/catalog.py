"""Registry of streaming jobs, keyed by output table name."""

from collections.abc import Callable

from wardlens.jobs.workspace import Workspace
from wardlens.sources.raw import RawTables
from wardlens.streaming import admissions, alerts, patients, requests
from wardlens.streaming.stream import Stream

STREAMS: dict[str, Callable[[Workspace, RawTables], Stream]] = {
    "arrived_admissions": admissions.load_stays,
    "live_monthly_trend": admissions.monthly_trend,
    "live_department_kpis": admissions.department_kpis,
    "corrected_admissions": admissions.apply_updates,
    "live_patients": patients.distinct_people,
    "readmission_alerts": alerts.readmission_alerts,
    "live_answers": requests.answer_requests,
}
