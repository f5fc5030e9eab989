SELECT * FROM (VALUES
    ('customers', 'primary_key', 'id',
     (SELECT count(*) FROM (FROM silver_customers QUALIFY id IS NULL OR count(*) OVER (PARTITION BY id) > 1))),
    ('customers', 'not_null', 'full_name', (SELECT count(*) FROM silver_customers WHERE full_name IS NULL)),
    ('customers', 'max_length', 'full_name', (SELECT count(*) FROM silver_customers WHERE length(full_name) > 100)),
    ('customers', 'not_null', 'address', (SELECT count(*) FROM silver_customers WHERE address IS NULL)),
    ('customers', 'max_length', 'address', (SELECT count(*) FROM silver_customers WHERE length(address) > 255)),
    ('customers', 'not_null', 'phone', (SELECT count(*) FROM silver_customers WHERE phone IS NULL)),
    ('customers', 'max_length', 'phone', (SELECT count(*) FROM silver_customers WHERE length(phone) > 100)),
    ('customers', 'not_null', 'email', (SELECT count(*) FROM silver_customers WHERE email IS NULL)),
    ('customers', 'max_length', 'email', (SELECT count(*) FROM silver_customers WHERE length(email) > 100)),
    ('customers', 'unique', 'email',
     (SELECT count(*) FROM (FROM silver_customers QUALIFY count(email) OVER (PARTITION BY email) > 1))),
    ('customers', 'not_null', 'registration_datetime',
     (SELECT count(*) FROM silver_customers WHERE registration_datetime IS NULL)),
    ('bank_accounts', 'primary_key', 'id',
     (SELECT count(*) FROM (FROM silver_bank_accounts QUALIFY id IS NULL OR count(*) OVER (PARTITION BY id) > 1))),
    ('bank_accounts', 'max_length', 'account_number',
     (SELECT count(*) FROM silver_bank_accounts WHERE length(account_number) > 50)),
    ('bank_accounts', 'unique', 'account_number',
     (SELECT count(*) FROM (FROM silver_bank_accounts QUALIFY count(account_number) OVER (PARTITION BY account_number) > 1))),
    ('bank_accounts', 'not_null', 'balance', (SELECT count(*) FROM silver_bank_accounts WHERE balance IS NULL)),
    ('bank_accounts', 'money', 'balance',
     (SELECT count(*) FROM silver_bank_accounts WHERE abs(balance) >= 9999999999999.995::DOUBLE)),
    ('bank_accounts', 'foreign_key', 'customer_id',
     (SELECT count(*) FROM silver_bank_accounts AS child
      ANTI JOIN silver_customers AS parent ON child.customer_id = parent.id
      WHERE child.customer_id IS NOT NULL)),
    ('transactions', 'primary_key', 'id',
     (SELECT count(*) FROM (FROM silver_transactions QUALIFY id IS NULL OR count(*) OVER (PARTITION BY id) > 1))),
    ('transactions', 'max_length', 'account_number',
     (SELECT count(*) FROM silver_transactions WHERE length(account_number) > 50)),
    ('transactions', 'foreign_key', 'account_number',
     (SELECT count(*) FROM silver_transactions AS child
      ANTI JOIN silver_bank_accounts AS parent ON child.account_number = parent.account_number
      WHERE child.account_number IS NOT NULL)),
    ('transactions', 'not_null', 'txn_date', (SELECT count(*) FROM silver_transactions WHERE txn_date IS NULL)),
    ('transactions', 'not_null', 'txn_type', (SELECT count(*) FROM silver_transactions WHERE txn_type IS NULL)),
    ('transactions', 'max_length', 'txn_type', (SELECT count(*) FROM silver_transactions WHERE length(txn_type) > 255)),
    ('transactions', 'not_null', 'amount', (SELECT count(*) FROM silver_transactions WHERE amount IS NULL)),
    ('transactions', 'money', 'amount',
     (SELECT count(*) FROM silver_transactions WHERE abs(amount) >= 9999999999999.995::DOUBLE)),
    ('transactions', 'max_length', 'description',
     (SELECT count(*) FROM silver_transactions WHERE length(description) > 255))
) AS summary (table_name, rule, column_name, violations)
