"""The referral program's business logic, implemented as DataFrame transformations."""
