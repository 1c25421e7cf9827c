SELECT process_id, role, resolved_namespace, job, instance, host_instance FROM identities
