"""Plan paths of the trial cohort on small made-up tables."""

from events import event, frame
from subfunnel.operators import cleaning, users


def test_plan_paths_ties_missing_names_and_switches(spark):
    rows = [
        # u1: promo trial, renews on the regular plan.
        event("u1", "free_trial", 0, subscription_name="weekly_promo"),
        event("u1", "recurrent", 7, subscription_name="weekly_promo"),
        event("u1", "recurrent", 14, subscription_name="weekly"),
        # u2: two trial rows on one day; the smaller name wins, a missing name loses.
        event("u2", "free_trial", 0, subscription_name=None),
        event("u2", "free_trial", 0, subscription_name="weekly_b"),
        event("u2", "free_trial", 0, subscription_name="weekly_a"),
        # Two payments on the latest day: the smaller name wins.
        event("u2", "recurrent", 7, subscription_name="weekly_z"),
        event("u2", "recurrent", 7, subscription_name="weekly_a", copy=1),
        # u3: never pays; u4: no trial, so not in the cohort; a NULL id is left out.
        event("u3", "free_trial", 0, subscription_name="weekly"),
        event("u4", "recurrent", 7, subscription_name="weekly"),
        event(None, "free_trial", 0),
        # A refunded payment does not count as the latest plan.
        event("u3", "recurrent", 7, subscription_name="weekly_promo", refund=True),
    ]
    got = {r["user_id"]: (r["trial_plan"], r["paid_plan"], r["recurrent_count"])
           for r in users.plan_paths(cleaning.clean_events(frame(spark, rows))).collect()}
    assert got == {
        "u1": ("weekly_promo", "weekly", 2),
        "u2": ("weekly_a", "weekly_a", 2),
        "u3": ("weekly", None, 0),
    }
