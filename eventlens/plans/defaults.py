"""Default parameters of the standard product-analytics jobs.

The standard funnel follows a template from first view to purchase:
template_view -> editor_open -> export_tap -> purchase, over the fourth
quarter of 2025, labelling devices that installed the main editor app on
the unit's day as ``new``.  Retention follows app opens over March and
April 2026 with a 180-day look-back.  Every job takes these as keyword
arguments, so a scheduler can pass others.
"""

from eventlens.functions.steps import Step, json_field_equals

FUNNEL_STEPS = ("template_view", "editor_open", "export_tap", "purchase")
FUNNEL_START = "2025-10-01"
FUNNEL_END = "2025-12-31"
MAIN_APP = "com.example.editor"

EXPERIMENT_ID = "exp_checkout_v2"
EXPERIMENT_PATTERN = "exp_s%"
PARTICIPATION_EVENT = "experiment_participate"
CONTROL_VARIANT = "control"

RETENTION_EVENT = "app_open"
RETENTION_START = "2026-03-01"
RETENTION_END = "2026-04-30"
LOOKBACK_DAYS = 180

TRAILING_AS_OF = "2026-01-31"
TRAILING_DAYS = 7
TRAILING_GO_BACK = 1


def neon_template_step() -> Step:
    """Template views of templates in the ``neon`` category."""
    return Step("template_view", json_field_equals("params", "category", "neon"))
