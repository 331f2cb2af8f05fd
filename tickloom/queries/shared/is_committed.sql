-- Whether the loader has committed the message `m`.
EXISTS (
    SELECT 1 FROM consumer_offsets AS o
    WHERE o.consumer_group = 'price-loader'
      AND o.msg_partition = m.msg_partition AND m.msg_offset < o.next_offset
)
