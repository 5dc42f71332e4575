"""The analysis as DataFrame plans: cleaning, the three marts, sales, service
and customer reports, map aggregations, stored outputs and the upsert store.
``reference_sql`` states what the reports return, in SQL, for tests."""
