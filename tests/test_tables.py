import pytest

from oracle import assert_same, duck
from tessera.plans import bank, cars, insurance, inventory

CASES = [
    (insurance.insurance_load_clean, insurance.INSURANCE_LOAD_CLEAN_SQL),
    (insurance.insurance_describe, insurance.INSURANCE_DESCRIBE_SQL),
    (insurance.charges_by_smoker_region, insurance.CHARGES_BY_SMOKER_REGION_SQL),
    (insurance.children_one_hot, insurance.CHILDREN_ONE_HOT_SQL),
    (insurance.insurance_feature_vectors, insurance.INSURANCE_FEATURE_VECTORS_SQL),
    (cars.cars_load_clean, cars.CARS_LOAD_CLEAN_SQL),
    (cars.cars_sample, cars.CARS_SAMPLE_SQL),
    (cars.car_pair_density, cars.CAR_PAIR_DENSITY_SQL),
    (bank.bank_contacts_latest, bank.BANK_CONTACTS_LATEST_SQL),
    (bank.bank_category_counts, bank.BANK_CATEGORY_COUNTS_SQL),
    (bank.bank_category_index, bank.BANK_CATEGORY_INDEX_SQL),
    (bank.bank_one_hot_encoding, bank.BANK_ONE_HOT_ENCODING_SQL),
    (bank.deposit_rate_by_category, bank.DEPOSIT_RATE_BY_CATEGORY_SQL),
    (bank.deposit_label_index, bank.DEPOSIT_LABEL_INDEX_SQL),
    (bank.bank_train_test_split, bank.BANK_TRAIN_TEST_SPLIT_SQL),
    (bank.bank_numeric_describe, bank.BANK_NUMERIC_DESCRIBE_SQL),
    (bank.bank_column_histograms, bank.BANK_COLUMN_HISTOGRAMS_SQL),
    (bank.late_arrivals_by_month, bank.LATE_ARRIVALS_BY_MONTH_SQL),
    (bank.bank_correlation_matrix, bank.BANK_CORRELATION_MATRIX_SQL),
    (inventory.table_row_counts, inventory.TABLE_ROW_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_table_jobs_match_sql(spark, medium, job, sql):
    assert_same(job(spark, medium), duck(medium, sql))
