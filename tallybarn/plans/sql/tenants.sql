-- The accounting tenants.
SELECT DISTINCT tenant FROM business_rules WHERE rule_set = 'country' AND tenant IS NOT NULL
