"""Business rules of the policy table: value domains, fee bands and the payout rule."""

from __future__ import annotations

CANONICAL_GENDERS = ["M", "F"]
CANONICAL_DEFERRALS = [0, 5, 10, 15, 20]
CANONICAL_RIDERS = ["None", "GMWB", "GMIB"]
CANONICAL_BENEFIT_TYPES = ["None", "AccountValue", "ReturnOfPremium", "SteppedUp"]
CANONICAL_STATUSES = ["deferred", "payout"]

# Annual fee-rate bands (low, high) of the source generator; draws are uniform in [low, high).
# M&E by (has_death_benefit, rider_type).
ME_BANDS = {
    (False, "None"): (0.005, 0.009), (False, "GMWB"): (0.008, 0.012), (False, "GMIB"): (0.009, 0.013),
    (True, "None"): (0.008, 0.012), (True, "GMWB"): (0.012, 0.016), (True, "GMIB"): (0.013, 0.017),
}
ADMIN_BAND = (0.001, 0.003)
RIDER_BANDS = {"None": (0.0, 0.0), "GMWB": (0.006, 0.012), "GMIB": (0.007, 0.013)}
BENEFIT_FEE_BANDS = {"None": (0.0, 0.0), "AccountValue": (0.0, 0.0), "ReturnOfPremium": (0.002, 0.004),
                     "SteppedUp": (0.003, 0.006)}

DAYS_PER_DEFERRAL_YEAR = 365  # a deferral year is 365 days, so payout can start before the anniversary
