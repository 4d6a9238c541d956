"""Clinical presets: the sheet headers, canonical names, roll-up lists and leak rules
of the radiosurgery cohort. Operators take names as parameters; these are the defaults.
"""

from __future__ import annotations

# ---------------------------------------------------------------- standard ETL aliases
# Canonical visit column -> accepted raw headers, first alias wins.
EVENT_ALIASES: dict[str, list[str]] = {
    "patient_identifier": ["patient_identifier", "patient_id", "mrn", "subject_id"],
    "visit_class": ["visit_class"],
    "time_from_gk_days": ["time_from_gk_days", "days_from_gk", "days_from_srs"],
    "ctcae_cns_necrosis": ["ctcae_cns_necrosis", "cns_necrosis_grade", "rn_grade"],
    "kps": ["kps", "kps_at_gks"],
}
EVENT_NUMERIC = ["time_from_gk_days", "ctcae_cns_necrosis", "kps"]

# Canonical patient column -> accepted raw headers.
PATIENT_ALIASES: dict[str, list[str]] = {
    "patient_identifier": ["patient_identifier", "patient_id", "mrn", "subject_id"],
    "age": ["age_diagnosis", "age"],
    "primary_histology": ["primary_cancer", "primary_histology"],
    "extracranial_disease": ["extracranial_disease_status", "extracranial_disease"],
    "days_to_death_from_gk": ["days_to_death_from_gk", "days_to_death"],
    "total_fu_time": ["total_fu_time", "follow_up_days"],
}
PATIENT_NUMERIC = ["age", "days_to_death_from_gk", "total_fu_time"]

# Canonical plan column -> accepted raw headers (plan sheet), in report order.
PLAN_ALIASES: dict[str, list[str]] = {
    "patient_identifier": ["patient_identifier", "patient_id", "mrn", "subject_id"],
    "gk_id": ["gk_id", "plan_id", "srs_id"],
    "margin_dose": ["margin_dose", "margin_dose_gy", "margindose_gy", "dose_margin"],
    "v12_cc": ["v12_cc", "v12", "v12cc"],
    "largest_target_volume_cc": ["largest_target_volume_cc", "target_volume_largest", "max_target_volume_cc"],
    "num_targets": ["num_targets", "n_targets", "num_gk_targets"],
    "piv_cc": ["piv_cc", "piv", "piv_volume_cc"],
    "beam_on_time_min": ["beam_on_time_min", "beam_on_time", "beamontime", "beam_on_minutes"],
}
PLAN_NUMERIC = ["margin_dose", "v12_cc", "largest_target_volume_cc", "num_targets", "piv_cc", "beam_on_time_min"]

# Visit-sheet plan measurements brought onto plan rows by the standard ETL: raw -> canonical.
VISIT_PLAN_COLUMNS: dict[str, str] = {
    "num_gk_targets": "num_gk_targets",
    "total_num_tumors_gk": "total_num_tumors_gk",
    "num_lobar_gk": "num_lobar_gk",
    "num_brainstem_gk": "num_brainstem_gk",
    "num_thal_bg_gk": "num_thal_bg_gk",
    "num_cerebellum_gk": "num_cerebellum_gk",
    "num_skull_gk": "num_skull_gk",
    "xdimension_largest": "xdimension_largest",
    "ydimension_largest": "ydimension_largest",
    "zdimension_largest": "zdimension_largest",
    "max_linear_dimension_largest": "max_linear_dimension_largest",
    "target_volume_largest": "largest_target_volume_cc",
    "planned_isodose_volume_largest": "piv_cc_largest",
    "volume_12gy_largest": "v12_cc_largest",
    "num_isocenters_largest": "num_isocenters_largest",
    "margin_dose_largest": "margin_dose_largest",
    "percent_isodose_largest": "percent_isodose_largest",
    "pci_largest": "pci_largest",
    "gri_largest": "gri_largest",
    "max_dose": "max_dose_largest",
    "min_dose": "min_dose_largest",
    "mean_dose": "mean_dose_largest",
}

# ---------------------------------------------------------------- wide ETL keep lists
# Plan-sheet columns the wide ETL keeps, in order, and their renames.
WIDE_PLAN_KEEP = [
    "patient_identifier", "gk_id", "days_after_initial_gk", "gk_count", "target_count",
    "total_targets", "largest_target_in_plan", "target_working_label", "target_volume",
    "planned_isodose_volume", "gtvpiv", "pci", "gri", "margin_dose", "percent_isodose",
    "volume_12gy", "max_dose", "beam_on_time", "total_vol_all_targets",
]
WIDE_PLAN_RENAME = {
    "planned_isodose_volume": "piv_cc",
    "gtvpiv": "piv_cc",
    "volume_12gy": "v12_cc",
    "beam_on_time": "beam_on_time_min",
    "target_count": "num_targets",
    "max_dose": "max_dose_plan",
}
WIDE_PLAN_TEXT = ["patient_identifier", "gk_id", "target_working_label"]

# Visit-sheet columns the wide ETL keeps, in order, and their renames.
WIDE_VISIT_KEEP = [
    "total_vol_all_targets", "num_gk_targets", "total_num_tumors_gk", "num_lobar_gk",
    "num_brainstem_gk", "num_thal_bg_gk", "num_cerebellum_gk", "num_skull_gk",
    "xdimension_largest", "ydimension_largest", "zdimension_largest",
    "max_linear_dimension_largest", "target_volume_largest",
    "planned_isodose_volume_largest", "coverage_largest", "pci_largest", "gri_largest",
    "margin_dose_largest", "percent_isodose_largest", "volume_12gy_largest",
    "num_isocenters_largest", "max_dose", "min_dose", "mean_dose", "beam_on_time", "kps_at_gks",
]
WIDE_VISIT_RENAME = {
    "planned_isodose_volume_largest": "piv_cc_largest",
    "volume_12gy_largest": "v12_cc_largest",
    "max_dose": "max_dose_largest",
    "min_dose": "min_dose_largest",
    "mean_dose": "mean_dose_largest",
}

# Patient-sheet columns the wide ETL keeps, in order, and their renames.
WIDE_PATIENT_KEEP = [
    "patient_identifier", "age_diagnosis", "primary_cancer", "extracranial_disease_status",
    "kps_at_gks", "total_fu_time", "days_to_death_from_gk",
]
WIDE_PATIENT_RENAME = {
    "age_diagnosis": "age",
    "primary_cancer": "primary_histology",
    "extracranial_disease_status": "extracranial_disease",
    "kps_at_gks": "kps_pre_gk",
}

# ---------------------------------------------------------------- plan roll-up
# Burden columns: summed and maximised per patient.
ROLLUP_SUM = [
    "num_targets", "num_gk_targets", "total_num_tumors_gk", "num_lobar_gk", "num_brainstem_gk",
    "num_thal_bg_gk", "num_cerebellum_gk", "num_skull_gk", "total_vol_all_targets",
]
# Dose and geometry columns: averaged and maximised per patient.
ROLLUP_MEAN = [
    "margin_dose", "beam_on_time_min", "piv_cc", "v12_cc", "largest_target_volume_cc",
    "max_linear_dimension_largest", "xdimension_largest", "ydimension_largest", "zdimension_largest",
    "piv_cc_largest", "v12_cc_largest", "margin_dose_largest", "percent_isodose_largest",
    "pci_largest", "gri_largest", "max_dose_largest", "min_dose_largest", "mean_dose_largest",
]

# Plan fields a curve payload may carry for each plan record.
PAYLOAD_PLAN_FIELDS = [
    "margin_dose", "beam_on_time_min", "total_vol_all_targets", "max_dose_largest",
    "num_gk_targets", "total_num_tumors_gk", "num_lobar_gk", "num_brainstem_gk",
    "num_thal_bg_gk", "num_cerebellum_gk", "num_skull_gk", "max_linear_dimension_largest",
    "largest_target_volume_cc", "piv_cc_largest", "v12_cc_largest", "num_isocenters_largest",
    "margin_dose_largest", "percent_isodose_largest", "pci_largest", "gri_largest",
    "min_dose_largest", "mean_dose_largest",
]
# Scalar fields of a curve payload.
PAYLOAD_SCALARS = ["age", "primary_histology", "extracranial_disease", "kps_pre_gk", "total_fu_time"]

# ---------------------------------------------------------------- labels and horizons
HORIZON_MONTHS = [3, 6, 9, 12, 15, 18, 21, 24]
OS_LABELS = ["label_os_180d", "label_os_365d", "label_os_any"]
RN_LABELS = ["label_rn_180d", "label_rn_365d", "label_rn_any"]

# ---------------------------------------------------------------- leak filters
# Outcome and follow-up names every survival preset removes.
OS_SET = [
    "patient_identifier", "label_os_180d", "label_os_365d", "label_os_any", "days_to_death_from_gk",
    "total_fu_time", "kps_last", "kps_min", "kps_max", "rn_any_ever",
]
# preset -> (exact names, substrings of the lower-cased name)
LEAK_PRESETS: dict[str, tuple[list[str], list[str]]] = {
    "baseline_os": (
        OS_SET,
        ["label_", "follow", "fu", "_fu_", "to_death", "days_to_", "outcome", "mrn", "_id", "id_", "identifier"],
    ),
    "rn": (
        ["patient_identifier", "gk_id", "label_rn_180d", "label_rn_365d", "label_rn_any",
         "kps_last", "kps_min", "kps_max", "total_fu_time", "rn_any_ever"],
        ["label_", "to_death", "days_to_", "outcome", "followup", "fu_", "_fu_", "censor", "rn_any",
         "mrn", "id_", "_id", "identifier"],
    ),
    "dts": (
        ["y", "death"],
        ["days_to_death", "cause_of_death", "total_fu_time", "follow_up", "followup", "_fu", "label_",
         "y_", "oof", "auc", "subseq_", "kps_last", "rn_any_ever"],
    ),
}

# Distinct-value ceiling for a text column to count as categorical.
MAX_CATEGORIES = 50
