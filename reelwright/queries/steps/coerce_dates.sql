SELECT raw_release_date, release_date FROM ${typed_beside_raw}
