"""Mask PII before it is stored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, substring

from tillwatch.functions.masking import (
    hash_email,
    mask_address,
    mask_email,
    mask_name,
    mask_phone,
)
from tillwatch.settings import MaskingConfig

_USER_MASKS = {
    "email": mask_email,
    "phone": mask_phone,
    "first_name": mask_name,
    "last_name": mask_name,
}


def mask_user_pii(
    users: DataFrame, masking: MaskingConfig = MaskingConfig()
) -> DataFrame:
    """Add a hash of the original email and, if masking is enabled, mask the email, phone and names."""
    masked_columns = {
        name: mask(col(name)) for name, mask in _USER_MASKS.items() if masking.enabled
    }
    return users.withColumns(
        {"email_hash": hash_email(col("email"), masking.salt), **masked_columns}
    )


def truncate_account_numbers(users: DataFrame) -> DataFrame:
    """Truncate card numbers to their last four characters and IBANs to their country code."""
    bank = col("bank").withField("card_number", substring("bank.card_number", -4, 4))
    return users.withColumn(
        "bank", bank.withField("iban", substring("bank.iban", 1, 2))
    )


def sanitize_users(users: DataFrame, masking: MaskingConfig) -> DataFrame:
    """Sanitize user documents for storage: always truncate account numbers, and mask PII if masking is enabled."""
    return mask_user_pii(truncate_account_numbers(users), masking)


def mask_customer_addresses(
    customers: DataFrame, masking: MaskingConfig = MaskingConfig()
) -> DataFrame:
    """Return each customer's street address, with the house number redacted if masking is enabled."""
    address = col("full_address")
    output_address = mask_address(address) if masking.enabled else address
    return customers.select("customer_id", output_address.alias("masked_address"))
