SELECT id, name, contact_person, email, phone, address, city, state, zip_code, country,
       payment_terms, lead_time_days, credit_limit, tax_id
FROM suppliers
