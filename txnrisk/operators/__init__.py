"""DataFrame-to-DataFrame operators. Missing values must be represented as null; see `nans_to_nulls`."""
