SELECT raw_adult, adult FROM ${typed_beside_raw}
