make_timestamp(epoch_us($1))
