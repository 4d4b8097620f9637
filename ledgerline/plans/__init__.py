"""The analytical and cleaning queries, as DataFrame -> DataFrame functions
grouped by subject: shop cleaning, clickstream, shop revenue, franchise sales,
trips, HR, rules, quality and audit, text, exports."""
