-- Per table and declared column: rows, NULLs and distinct non-NULL values.
SELECT 'institutions' AS "table", 'institution_id' AS "column", 'bigint' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(institution_id) AS BIGINT) AS nulls, CAST(count(DISTINCT institution_id) AS BIGINT) AS "distinct" FROM institutions
UNION ALL
SELECT 'institutions' AS "table", 'name' AS "column", 'string' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(name) AS BIGINT) AS nulls, CAST(count(DISTINCT name) AS BIGINT) AS "distinct" FROM institutions
UNION ALL
SELECT 'institutions' AS "table", 'abbreviation' AS "column", 'string' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(abbreviation) AS BIGINT) AS nulls, CAST(count(DISTINCT abbreviation) AS BIGINT) AS "distinct" FROM institutions
UNION ALL
SELECT 'institutions' AS "table", 'third_party_id' AS "column", 'string' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(third_party_id) AS BIGINT) AS nulls, CAST(count(DISTINCT third_party_id) AS BIGINT) AS "distinct" FROM institutions
UNION ALL
SELECT 'institutions' AS "table", 'gl_credit' AS "column", 'string' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(gl_credit) AS BIGINT) AS nulls, CAST(count(DISTINCT gl_credit) AS BIGINT) AS "distinct" FROM institutions
UNION ALL
SELECT 'institutions' AS "table", 'gl_lease' AS "column", 'string' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(gl_lease) AS BIGINT) AS nulls, CAST(count(DISTINCT gl_lease) AS BIGINT) AS "distinct" FROM institutions
UNION ALL
SELECT 'institutions' AS "table", 'gl_accrual' AS "column", 'string' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(gl_accrual) AS BIGINT) AS nulls, CAST(count(DISTINCT gl_accrual) AS BIGINT) AS "distinct" FROM institutions
UNION ALL
SELECT 'institutions' AS "table", 'gl_vat_registered' AS "column", 'string' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(gl_vat_registered) AS BIGINT) AS nulls, CAST(count(DISTINCT gl_vat_registered) AS BIGINT) AS "distinct" FROM institutions
UNION ALL
SELECT 'institutions' AS "table", 'gl_vat_unregistered' AS "column", 'string' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(gl_vat_unregistered) AS BIGINT) AS nulls, CAST(count(DISTINCT gl_vat_unregistered) AS BIGINT) AS "distinct" FROM institutions
UNION ALL
SELECT 'affiliations' AS "table", 'affiliation_id' AS "column", 'bigint' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(affiliation_id) AS BIGINT) AS nulls, CAST(count(DISTINCT affiliation_id) AS BIGINT) AS "distinct" FROM affiliations
UNION ALL
SELECT 'affiliations' AS "table", 'parent_retailer' AS "column", 'string' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(parent_retailer) AS BIGINT) AS nulls, CAST(count(DISTINCT parent_retailer) AS BIGINT) AS "distinct" FROM affiliations
UNION ALL
SELECT 'affiliations' AS "table", 'institution_id' AS "column", 'bigint' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(institution_id) AS BIGINT) AS nulls, CAST(count(DISTINCT institution_id) AS BIGINT) AS "distinct" FROM affiliations
UNION ALL
SELECT 'affiliations' AS "table", 'mcc' AS "column", 'string' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(mcc) AS BIGINT) AS nulls, CAST(count(DISTINCT mcc) AS BIGINT) AS "distinct" FROM affiliations
UNION ALL
SELECT 'affiliations' AS "table", 'vat_id' AS "column", 'string' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(vat_id) AS BIGINT) AS nulls, CAST(count(DISTINCT vat_id) AS BIGINT) AS "distinct" FROM affiliations
UNION ALL
SELECT 'affiliations' AS "table", 'legal_name' AS "column", 'string' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(legal_name) AS BIGINT) AS nulls, CAST(count(DISTINCT legal_name) AS BIGINT) AS "distinct" FROM affiliations
UNION ALL
SELECT 'affiliations' AS "table", 'tax_id' AS "column", 'string' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(tax_id) AS BIGINT) AS nulls, CAST(count(DISTINCT tax_id) AS BIGINT) AS "distinct" FROM affiliations
UNION ALL
SELECT 'businesses' AS "table", 'business_id' AS "column", 'bigint' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(business_id) AS BIGINT) AS nulls, CAST(count(DISTINCT business_id) AS BIGINT) AS "distinct" FROM businesses
UNION ALL
SELECT 'businesses' AS "table", 'retailer' AS "column", 'string' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(retailer) AS BIGINT) AS nulls, CAST(count(DISTINCT retailer) AS BIGINT) AS "distinct" FROM businesses
UNION ALL
SELECT 'businesses' AS "table", 'affiliation_id' AS "column", 'bigint' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(affiliation_id) AS BIGINT) AS nulls, CAST(count(DISTINCT affiliation_id) AS BIGINT) AS "distinct" FROM businesses
UNION ALL
SELECT 'businesses' AS "table", 'consolidate' AS "column", 'int' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(consolidate) AS BIGINT) AS nulls, CAST(count(DISTINCT consolidate) AS BIGINT) AS "distinct" FROM businesses
UNION ALL
SELECT 'businesses' AS "table", 'name' AS "column", 'string' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(name) AS BIGINT) AS nulls, CAST(count(DISTINCT name) AS BIGINT) AS "distinct" FROM businesses
UNION ALL
SELECT 'businesses' AS "table", 'address' AS "column", 'string' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(address) AS BIGINT) AS nulls, CAST(count(DISTINCT address) AS BIGINT) AS "distinct" FROM businesses
UNION ALL
SELECT 'terminals' AS "table", 'terminal_id' AS "column", 'bigint' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(terminal_id) AS BIGINT) AS nulls, CAST(count(DISTINCT terminal_id) AS BIGINT) AS "distinct" FROM terminals
UNION ALL
SELECT 'terminals' AS "table", 'terminal' AS "column", 'string' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(terminal) AS BIGINT) AS nulls, CAST(count(DISTINCT terminal) AS BIGINT) AS "distinct" FROM terminals
UNION ALL
SELECT 'terminals' AS "table", 'business_id' AS "column", 'bigint' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(business_id) AS BIGINT) AS nulls, CAST(count(DISTINCT business_id) AS BIGINT) AS "distinct" FROM terminals
UNION ALL
SELECT 'terminals' AS "table", 'lease_amount' AS "column", 'decimal(18,2)' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(lease_amount) AS BIGINT) AS nulls, CAST(count(DISTINCT lease_amount) AS BIGINT) AS "distinct" FROM terminals
UNION ALL
SELECT 'terminals' AS "table", 'status' AS "column", 'string' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(status) AS BIGINT) AS nulls, CAST(count(DISTINCT status) AS BIGINT) AS "distinct" FROM terminals
UNION ALL
SELECT 'terminals' AS "table", 'started_at' AS "column", 'timestamp_ntz' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(started_at) AS BIGINT) AS nulls, CAST(count(DISTINCT started_at) AS BIGINT) AS "distinct" FROM terminals
UNION ALL
SELECT 'terminals' AS "table", 'started_at_alt' AS "column", 'timestamp_ntz' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(started_at_alt) AS BIGINT) AS nulls, CAST(count(DISTINCT started_at_alt) AS BIGINT) AS "distinct" FROM terminals
UNION ALL
SELECT 'bank_accounts' AS "table", 'account_id' AS "column", 'bigint' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(account_id) AS BIGINT) AS nulls, CAST(count(DISTINCT account_id) AS BIGINT) AS "distinct" FROM bank_accounts
UNION ALL
SELECT 'bank_accounts' AS "table", 'account_number' AS "column", 'string' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(account_number) AS BIGINT) AS nulls, CAST(count(DISTINCT account_number) AS BIGINT) AS "distinct" FROM bank_accounts
UNION ALL
SELECT 'bank_accounts' AS "table", 'status' AS "column", 'int' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(status) AS BIGINT) AS nulls, CAST(count(DISTINCT status) AS BIGINT) AS "distinct" FROM bank_accounts
UNION ALL
SELECT 'account_links' AS "table", 'affiliation_id' AS "column", 'bigint' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(affiliation_id) AS BIGINT) AS nulls, CAST(count(DISTINCT affiliation_id) AS BIGINT) AS "distinct" FROM account_links
UNION ALL
SELECT 'account_links' AS "table", 'account_id' AS "column", 'bigint' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(account_id) AS BIGINT) AS nulls, CAST(count(DISTINCT account_id) AS BIGINT) AS "distinct" FROM account_links
UNION ALL
SELECT 'account_links' AS "table", 'status' AS "column", 'int' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(status) AS BIGINT) AS nulls, CAST(count(DISTINCT status) AS BIGINT) AS "distinct" FROM account_links
UNION ALL
SELECT 'account_links' AS "table", 'percentage' AS "column", 'decimal(5,2)' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(percentage) AS BIGINT) AS nulls, CAST(count(DISTINCT percentage) AS BIGINT) AS "distinct" FROM account_links
UNION ALL
SELECT 'leases' AS "table", 'retailer' AS "column", 'string' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(retailer) AS BIGINT) AS nulls, CAST(count(DISTINCT retailer) AS BIGINT) AS "distinct" FROM leases
UNION ALL
SELECT 'leases' AS "table", 'parent_retailer' AS "column", 'string' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(parent_retailer) AS BIGINT) AS nulls, CAST(count(DISTINCT parent_retailer) AS BIGINT) AS "distinct" FROM leases
UNION ALL
SELECT 'leases' AS "table", 'consolidate' AS "column", 'int' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(consolidate) AS BIGINT) AS nulls, CAST(count(DISTINCT consolidate) AS BIGINT) AS "distinct" FROM leases
UNION ALL
SELECT 'leases' AS "table", 'amount' AS "column", 'decimal(18,2)' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(amount) AS BIGINT) AS nulls, CAST(count(DISTINCT amount) AS BIGINT) AS "distinct" FROM leases
UNION ALL
SELECT 'leases' AS "table", 'pos_count' AS "column", 'int' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(pos_count) AS BIGINT) AS nulls, CAST(count(DISTINCT pos_count) AS BIGINT) AS "distinct" FROM leases
UNION ALL
SELECT 'leases' AS "table", 'status' AS "column", 'int' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(status) AS BIGINT) AS nulls, CAST(count(DISTINCT status) AS BIGINT) AS "distinct" FROM leases
UNION ALL
SELECT 'leases' AS "table", 'alerts' AS "column", 'int' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(alerts) AS BIGINT) AS nulls, CAST(count(DISTINCT alerts) AS BIGINT) AS "distinct" FROM leases
UNION ALL
SELECT 'leases' AS "table", 'created_by' AS "column", 'string' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(created_by) AS BIGINT) AS nulls, CAST(count(DISTINCT created_by) AS BIGINT) AS "distinct" FROM leases
UNION ALL
SELECT 'leases' AS "table", 'created_at' AS "column", 'timestamp_ntz' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(created_at) AS BIGINT) AS nulls, CAST(count(DISTINCT created_at) AS BIGINT) AS "distinct" FROM leases
UNION ALL
SELECT 'leases' AS "table", 'modified_by' AS "column", 'string' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(modified_by) AS BIGINT) AS nulls, CAST(count(DISTINCT modified_by) AS BIGINT) AS "distinct" FROM leases
UNION ALL
SELECT 'leases' AS "table", 'modified_at' AS "column", 'timestamp_ntz' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(modified_at) AS BIGINT) AS nulls, CAST(count(DISTINCT modified_at) AS BIGINT) AS "distinct" FROM leases
UNION ALL
SELECT 'leases' AS "table", 'disabled_at' AS "column", 'timestamp_ntz' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(disabled_at) AS BIGINT) AS nulls, CAST(count(DISTINCT disabled_at) AS BIGINT) AS "distinct" FROM leases
UNION ALL
SELECT 'leases' AS "table", 'disabled_reason' AS "column", 'string' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(disabled_reason) AS BIGINT) AS nulls, CAST(count(DISTINCT disabled_reason) AS BIGINT) AS "distinct" FROM leases
UNION ALL
SELECT 'payments' AS "table", 'payment_id' AS "column", 'bigint' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(payment_id) AS BIGINT) AS nulls, CAST(count(DISTINCT payment_id) AS BIGINT) AS "distinct" FROM payments
UNION ALL
SELECT 'payments' AS "table", 'retailer' AS "column", 'string' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(retailer) AS BIGINT) AS nulls, CAST(count(DISTINCT retailer) AS BIGINT) AS "distinct" FROM payments
UNION ALL
SELECT 'payments' AS "table", 'amount' AS "column", 'decimal(18,2)' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(amount) AS BIGINT) AS nulls, CAST(count(DISTINCT amount) AS BIGINT) AS "distinct" FROM payments
UNION ALL
SELECT 'payments' AS "table", 'status' AS "column", 'int' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(status) AS BIGINT) AS nulls, CAST(count(DISTINCT status) AS BIGINT) AS "distinct" FROM payments
UNION ALL
SELECT 'payments' AS "table", 'generated_at' AS "column", 'timestamp_ntz' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(generated_at) AS BIGINT) AS nulls, CAST(count(DISTINCT generated_at) AS BIGINT) AS "distinct" FROM payments
UNION ALL
SELECT 'payments' AS "table", 'post_date' AS "column", 'string' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(post_date) AS BIGINT) AS nulls, CAST(count(DISTINCT post_date) AS BIGINT) AS "distinct" FROM payments
UNION ALL
SELECT 'payment_notices' AS "table", 'payment_id' AS "column", 'bigint' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(payment_id) AS BIGINT) AS nulls, CAST(count(DISTINCT payment_id) AS BIGINT) AS "distinct" FROM payment_notices
UNION ALL
SELECT 'payment_notices' AS "table", 'generated_at' AS "column", 'timestamp_ntz' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(generated_at) AS BIGINT) AS nulls, CAST(count(DISTINCT generated_at) AS BIGINT) AS "distinct" FROM payment_notices
UNION ALL
SELECT 'lease_charges' AS "table", 'charge_id' AS "column", 'bigint' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(charge_id) AS BIGINT) AS nulls, CAST(count(DISTINCT charge_id) AS BIGINT) AS "distinct" FROM lease_charges
UNION ALL
SELECT 'lease_charges' AS "table", 'retailer' AS "column", 'string' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(retailer) AS BIGINT) AS nulls, CAST(count(DISTINCT retailer) AS BIGINT) AS "distinct" FROM lease_charges
UNION ALL
SELECT 'lease_charges' AS "table", 'payment_id' AS "column", 'bigint' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(payment_id) AS BIGINT) AS nulls, CAST(count(DISTINCT payment_id) AS BIGINT) AS "distinct" FROM lease_charges
UNION ALL
SELECT 'lease_charges' AS "table", 'amount' AS "column", 'decimal(18,2)' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(amount) AS BIGINT) AS nulls, CAST(count(DISTINCT amount) AS BIGINT) AS "distinct" FROM lease_charges
UNION ALL
SELECT 'lease_charges' AS "table", 'status' AS "column", 'int' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(status) AS BIGINT) AS nulls, CAST(count(DISTINCT status) AS BIGINT) AS "distinct" FROM lease_charges
UNION ALL
SELECT 'lease_charges' AS "table", 'charged_at' AS "column", 'timestamp_ntz' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(charged_at) AS BIGINT) AS nulls, CAST(count(DISTINCT charged_at) AS BIGINT) AS "distinct" FROM lease_charges
UNION ALL
SELECT 'chargebacks' AS "table", 'chargeback_id' AS "column", 'bigint' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(chargeback_id) AS BIGINT) AS nulls, CAST(count(DISTINCT chargeback_id) AS BIGINT) AS "distinct" FROM chargebacks
UNION ALL
SELECT 'chargebacks' AS "table", 'payment_id' AS "column", 'bigint' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(payment_id) AS BIGINT) AS nulls, CAST(count(DISTINCT payment_id) AS BIGINT) AS "distinct" FROM chargebacks
UNION ALL
SELECT 'chargebacks' AS "table", 'amount' AS "column", 'decimal(18,2)' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(amount) AS BIGINT) AS nulls, CAST(count(DISTINCT amount) AS BIGINT) AS "distinct" FROM chargebacks
UNION ALL
SELECT 'chargebacks' AS "table", 'registered_at' AS "column", 'timestamp_ntz' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(registered_at) AS BIGINT) AS nulls, CAST(count(DISTINCT registered_at) AS BIGINT) AS "distinct" FROM chargebacks
UNION ALL
SELECT 'destinations' AS "table", 'destination_id' AS "column", 'bigint' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(destination_id) AS BIGINT) AS nulls, CAST(count(DISTINCT destination_id) AS BIGINT) AS "distinct" FROM destinations
UNION ALL
SELECT 'destinations' AS "table", 'employee_id' AS "column", 'bigint' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(employee_id) AS BIGINT) AS nulls, CAST(count(DISTINCT employee_id) AS BIGINT) AS "distinct" FROM destinations
UNION ALL
SELECT 'destinations' AS "table", 'email' AS "column", 'string' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(email) AS BIGINT) AS nulls, CAST(count(DISTINCT email) AS BIGINT) AS "distinct" FROM destinations
UNION ALL
SELECT 'destinations' AS "table", 'employee_status' AS "column", 'int' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(employee_status) AS BIGINT) AS nulls, CAST(count(DISTINCT employee_status) AS BIGINT) AS "distinct" FROM destinations
UNION ALL
SELECT 'destinations' AS "table", 'system_id' AS "column", 'bigint' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(system_id) AS BIGINT) AS nulls, CAST(count(DISTINCT system_id) AS BIGINT) AS "distinct" FROM destinations
UNION ALL
SELECT 'destinations' AS "table", 'type_id' AS "column", 'bigint' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(type_id) AS BIGINT) AS nulls, CAST(count(DISTINCT type_id) AS BIGINT) AS "distinct" FROM destinations
UNION ALL
SELECT 'destinations' AS "table", 'status' AS "column", 'int' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(status) AS BIGINT) AS nulls, CAST(count(DISTINCT status) AS BIGINT) AS "distinct" FROM destinations
