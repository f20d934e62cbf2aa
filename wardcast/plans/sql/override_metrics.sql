-- Selected exam metrics with expert values applied to inpatient and outpatient settings.
-- uses: support
SELECT feed, item, setting, uptake, per_user, note FROM override_metrics
