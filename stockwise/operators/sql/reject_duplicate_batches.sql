SELECT f.seq,
       CASE WHEN f.batch_number IS NOT NULL
             AND (EXISTS (SELECT 1 FROM inventory_batches b WHERE b.batch_number = f.batch_number)
                  OR EXISTS (SELECT 1 FROM batch_feed g WHERE g.batch_number = f.batch_number AND g.seq < f.seq))
            THEN 'duplicate_batch_number' END AS reject_reason
FROM batch_feed f
