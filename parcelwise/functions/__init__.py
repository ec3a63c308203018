"""Column expressions shared by the operators."""

from parcelwise.functions.columns import (
    ape, band_of, fold_of, haversine_km, md5_bucket, post_full, safe_div, unit_xyz,
)
